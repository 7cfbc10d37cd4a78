from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesfloor.llm import manifest


def H(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [H("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        out.append(nodes)
    return out


def expected(rows, changed):
    """The manifest in plain Python: id to (leaf, subroot, root, proof, folded root)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(r) for r in groups[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    out = {}
    for k, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            digest, siblings = leaf(changed(row)), ""
            for tree, at in ((trees[name], i), (top, k)):
                for level in tree[:-1]:
                    run = level[at // 3 * 3 :][:3]
                    before, after = "".join(run[: at % 3]), "".join(run[at % 3 + 1 :])
                    digest, siblings, at = H(before + digest + after), siblings + before + after, at // 3
            out[row[0]] = (leaf(row), trees[name][-1][0], top[-1][0], H(siblings), digest)
    return out


@pytest.mark.parametrize("sizes", [(1,), (3, 1), (400, 82, 81, 28, 9, 4, 2), (7000, 1, 1, 1)])
def test_manifest_equals_plain_python(spark, sizes):
    texts = ["a\nb", None, "", "no break", "é\n" * 50]
    names = [None, "", "web", "é", "Web", "a", "b"]
    rows = [
        (k * 10_000 + 7 * i % 9973, names[k], None if i % 5 else "en", i, texts[i % 5])
        for k, n in enumerate(sizes) for i in range(n)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    received = [F.replace("text", F.lit("\n"), F.lit("")) if f == "text" else F.col(f) for f in manifest.FIELDS]
    found = manifest.verify(docs.repartition(5), manifest.row_digest(received)).collect()
    want = expected(rows, lambda r: (*r[:4], r[4] and r[4].replace("\n", "")))
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == want and len(found) == len(rows)
    broken = {r[0] for r in rows if "\n" in (r[4] or "")}
    assert {r["doc_id"] for r in found if not r["verified"]} == broken


def test_odd_tables(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string, node string"
    check = lambda docs: manifest.verify(docs, manifest.row_digest([F.col(f) for f in manifest.FIELDS]))
    assert check(spark.createDataFrame([], columns)).collect() == []
    rows = [(1, "a", None, None, "x", "n"), (1, "a", None, None, "x", "n"), (1, "a", None, None, "y", "n"), (None, None, None, None, None, None)]
    found = check(spark.createDataFrame(rows, columns)).collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
