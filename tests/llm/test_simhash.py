import itertools

import numpy as np
import xxhash

from salesfloor.llm import simhash


def brute_force(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    root = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance:
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    return root


def test_groups_equal_a_comparison_of_all_pairs(docs, texts):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [brute_force(t) for t in texts]
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == components(prints, 4)


def test_links_of_scattered_bits_are_found(spark):
    # Made-up fingerprints: chains of small steps around random centres.
    rng = np.random.default_rng(2)
    prints = []
    for centre in rng.integers(0, 2**63, 60).tolist():
        for _ in range(12):
            prints.append(centre)
            for bit in rng.choice(64, rng.integers(1, 7), replace=False).tolist():
                centre ^= 1 << bit
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    nodes = spark.createDataFrame([(p,) for p in prints], "node long")
    found = {r["node"]: r["component_id"] for r in simhash.link(nodes).collect()}
    root = components([p % 2**64 for p in prints], 4)
    groups = lambda labels: sorted(tuple(g) for g in _groups(labels))
    assert groups([found[p] for p in prints]) == groups(root)


def test_pairs_between_groups_are_complete_and_come_once(spark):
    sizes = {1: 300, 2: 5, 3: 1}
    rows = [(0, group, group * 1000 + i) for group, n in sizes.items() for i in range(n)] + [(9, 1, 1000)]
    held = spark.createDataFrame(rows, "at int, u int, a int")
    found = simhash.pairs_between_groups(held, held.select("at", held["u"].alias("v"), held["a"].alias("b")))
    pairs = [(r["a"], r["b"]) for r in found.collect()]
    wanted = {(a, b) for k, u, a in rows for j, v, b in rows if k == j and u != v}
    assert len(pairs) == len(wanted) and set(pairs) == wanted


def _groups(labels):
    out = {}
    for i, label in enumerate(labels):
        out.setdefault(label, []).append(i)
    return out.values()


def test_null_ids_and_empty_table(spark, no_docs):
    rows = [(None, "a b"), (None, "a b"), (3, "c d"), (2, "c d"), (None, "c d")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["component_id"]) for r in found) == ["2", "2", "2", "None", "None"]
    assert simhash.near_duplicates(no_docs).count() == 0
