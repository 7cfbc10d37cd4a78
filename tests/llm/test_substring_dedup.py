from salesfloor.llm import substring_dedup
from tests.llm.conftest import resplit


def brute_force(rows, length=100):
    """Bytes left of each text, cutting by a set of all passages seen so far."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        cut = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if raw[at : at + length] in seen:
                cut[at : at + length] = b"\1" * length
            seen.add(raw[at : at + length])
        kept = bytes(b for b, c in zip(raw, cut) if not c)
        out[i] = kept, len(raw) - len(kept), len([x for x in bytes(cut).split(b"\0") if x])
    return out


def test_cuts_equal_a_brute_force_search(spark, texts, monkeypatch):
    rows = [(len(texts) - i, t[:9000] if t else t) for i, t in enumerate(texts)]
    rows += [(1000 + i, ("ab" * i + "xyz") * 9 + "q" * i * 3) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        left = substring_dedup.remove_repeats(docs.repartition(parts, "text"))
        got = {r["doc_id"]: (bytes(r[-1]["kept"]), *r[-1][1:]) for r in left.collect()}
        assert got == brute_force(rows)


def test_empty_table(no_docs):
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_cuts_when_the_input_is_split_anew_between_steps(spark, texts, tmp_path, monkeypatch):
    rows = [(i, t[:9000] if t else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(9).write.parquet(str(tmp_path / "docs"))
    with resplit(spark, monkeypatch, substring_dedup):
        left = substring_dedup.remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
        got = {r["doc_id"]: (bytes(r[-1]["kept"]), *r[-1][1:]) for r in left.collect()}
    assert got == brute_force(rows)
