import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salesfloor.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [crc32(f.encode()) % resampling.BUCKETS for f in runs]


def expected(texts, target, percent, min_words, seed):
    """The same draw in plain Python: id to (features, weight, score, rank)."""
    raw, wanted = [0] * resampling.BUCKETS, [0] * resampling.BUCKETS
    for counts, group in ((raw, texts), (wanted, target)):
        for text in group:
            for b in features(text)[1]:
                counts[b] += 1
    S, T, n = sum(raw), sum(wanted), resampling.BUCKETS
    gains = [math.floor(1000 * math.log((t + 1) * (S + n) / ((s + 1) * (T + n)))) for s, t in zip(raw, wanted)]
    rows, candidates = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n_words >= min_words:
            candidates.append((-score, i))
    for rank, (_, i) in enumerate(sorted(candidates)[: len(candidates) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_slices_of_long_texts_keep_all_pairs(texts, monkeypatch):
    raw = pa.array([t and t.encode() for t in texts])
    for size in (1, 40, 1000, 1 << 20):
        monkeypatch.setattr(resampling, "SLICE_BYTES", size)
        found = [[] for _ in texts]
        for _, text, buckets in resampling.text_buckets(raw):
            for i, b in zip(text, buckets):
                found[i].append(b)
        assert [sorted(f) for f in found] == [sorted(features(t)[1]) for t in texts]


def test_draw_equals_plain_python(spark, docs, texts):
    target = [texts[20], None, "", "one", texts[30]]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, min_words in ((25, 20), (100, 0), (0, 20)):
        drawn = resampling.resample(docs, benchmark, percent, min_words, seed=3)
        assert drawn.columns[:-1] == ["doc_id", "_spans"]
        got = {r["doc_id"]: [r[-1][c] for c in ("n_features", "weight", "score", "rank")] for r in drawn.collect()}
        assert got == expected(texts, target, percent, min_words, 3)


def test_ranks_with_ties_repeats_and_many_partitions(spark):
    keys = [(i % 7, 5 if i % 3 else i % 50) for i in range(3000)]
    rows = spark.createDataFrame([(f, d, i) for i, (f, d) in enumerate(keys)], "falling long, id long, row long")
    ranked = resampling.top_ranks(rows.repartition(13), 1100).collect()
    order = sorted((f, d, i) for i, (f, d) in enumerate(keys))
    assert sorted((r.rank, r.row) for r in ranked if r.rank) == [(k, o[2]) for k, o in enumerate(order[:1100], 1)]
    assert len(ranked) == 3000


def test_regular_samples_give_even_segments(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BORDER_SAMPLES", 400)
    rows = spark.range(20_000).select(F.hash("id").cast("long").alias("falling"), "id", F.col("id").alias("row"))
    borders = resampling.segment_borders(rows, 20_000, 8)
    keys = np.sort(resampling._keys(rows.toArrow()))
    sizes = np.diff([0, *np.searchsorted(keys, borders), len(keys)])
    assert len(sizes) == 8 and sizes.max() < 2 * 20_000 / 8


def test_odd_tables(spark, no_docs):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(no_docs, target).count() == 0
    rows = [(None, "word " * 30, 1), (None, "word " * 30, 2), (4, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank long")
    drawn = resampling.resample(docs, target.limit(0), percent=100)
    assert drawn.columns == ["doc_id", "rank", "_resampled"]
    assert sorted((r["rank"], r["_resampled"]["rank"] is None) for r in drawn.collect()) == [(1, False), (2, False), (3, True)]
