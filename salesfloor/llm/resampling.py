"""Draw documents that resemble a target text: importance resampling.

Each document is weighed by its words and word pairs, hashed into buckets: a
feature that is more common in the target than in all documents adds to the
weight, others take from it.  Noise from a seeded hash of the id turns "the
highest scores" into a random draw that favours heavy documents and is the same
in every run.

The draw needs exact ranks, so scores are sorted in parallel by regular sampling:

* every partition sorts its own rows, and every so many-th of them is taken;
* these samples, in order, give the borders of segments of about equal size;
* each segment is sorted by one task, and the number of rows in the segments
  before it is added to the places within it.

Segments that hold no drawn document are counted but never sorted or moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.llm.common import unused_name
from salesfloor.session import written

BUCKETS = 10_000

#: Weights and noise are whole thousandths of a natural logarithm.
SCALE = 1000

#: How many rows, at most, mark the borders of segments, besides one for each partition.
BORDER_SAMPLES = 1 << 17

#: Bytes of a text that are cut into words at once.
SLICE_BYTES = 1 << 20

#: Lower-cases A-Z and turns all but letters, digits and non-ASCII bytes into spaces.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

KEY = ["falling", "id", "row"]


@cache
def _shifts() -> np.ndarray:
    """What n more bytes make of a checksum, by n, for each of its four bytes.

    CRC-32 is linear: the checksum of two strings put together is that of the
    first, changed by the length of the second, xor that of the second.
    """
    values = [[[crc32(bytes(n), b << k) ^ crc32(bytes(n)) for b in range(256)] for k in (0, 8, 16, 24)] for n in range(33)]
    return np.array(values, np.uint32)


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of strings put together, from those of both.

    ``lengths`` are the bytes of the second strings, 32 at most.
    """
    shifts, out = _shifts(), second
    for k in range(4):
        out = out ^ shifts[lengths, k, first >> np.uint32(8 * k) & np.uint32(255)]
    return out


def slices(texts: pa.Array) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Words of many short texts, or of a part of a long one, with each text's number."""
    held, size = [], 0
    for number, text in enumerate(texts):
        plain, start = (text.as_py() or b"").translate(PLAIN), 0
        while start < len(plain):
            end = plain.find(b" ", start + SLICE_BYTES)
            end = end if end >= 0 else len(plain)
            held.append((number, plain[start:end].split()))
            start, size = end + 1, size + end - start
            if size >= SLICE_BYTES:
                yield held
                held, size = [], 0
    yield held


def text_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The features of texts, a slice at a time: the text of each word, then the text
    and the bucket of each feature.

    Features are the words and the pairs of neighbouring words, repeats included.
    """
    last = np.array([0], np.uint32), np.array([-1])
    for held in slices(texts):
        words = list(chain.from_iterable(found for _, found in held))
        text = np.repeat([number for number, _ in held], [len(found) for _, found in held]).astype(np.int64)
        sums = np.fromiter(map(crc32, words), np.uint32, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        before, text_before = np.append(last[0], sums), np.append(last[1], text)
        last = before[-1:], text_before[-1:]
        spaced = joined_checksums(before[:-1], np.uint32(crc32(b" ")), 1)
        pairs = joined_checksums(spaced, sums, np.minimum(lengths, 32))
        for i in np.flatnonzero(lengths > 32):
            pairs[i] = crc32(words[i], int(spaced[i]))
        together = text_before[:-1] == text
        yield text, np.append(text, text[together]), np.append(sums, pairs[together]) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in text_buckets(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight."""
    ratio = ((target + 1) * (raw.sum() + BUCKETS)) / ((raw + 1) * (target.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Words, features and mean gain of a text; all 0 for a text without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            n, rows = len(batch), np.zeros((3, len(batch)), np.int64)
            for word, feature, buckets in text_buckets(batch):
                rows[0] += np.bincount(word, minlength=n)
                rows[1] += np.bincount(feature, minlength=n)
                rows[2] += np.bincount(feature, gains[buckets], n).astype(np.int64)
            rows[2] //= np.maximum(rows[1], 1)
            yield pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    return weights(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the id; null ids share that of an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / 2**32)))


def _keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    out = np.empty(batch.num_rows, [(k, np.int64) for k in KEY])
    for k in KEY:
        out[k] = batch.column(k).to_numpy()
    return out


def segment_borders(rows: DataFrame, count: int, segments: int) -> np.ndarray:
    """Keys that cut ``count`` rows into segments, from regular samples of sorted partitions."""
    step = max(1, count // BORDER_SAMPLES)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, batch.num_rows, step)))
            skip = (skip - batch.num_rows) % step if skip < batch.num_rows else skip - batch.num_rows

    runs = rows.select(*KEY).sortWithinPartitions(*KEY)
    samples = np.sort(_keys(runs.mapInArrow(take, runs.schema).toArrow()))
    return samples[np.arange(1, segments) * len(samples) // segments] if len(samples) else samples


def top_ranks(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with a column ``rank``: 1 to ``limit`` in order of KEY, then null.

    ``rows`` should be a written table, as it is read several times.
    """
    spark = rows.sparkSession
    count = rows.count()
    if not min(count, limit):
        return rows.withColumn("rank", F.lit(None).cast("long"))
    borders = segment_borders(rows, count, int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.arrow_udf("int")
    def find(falling: pa.Array, id: pa.Array, row: pa.Array) -> pa.Array:
        keys = _keys(pa.RecordBatch.from_arrays([falling, id, row], KEY))
        return pa.array(np.searchsorted(borders, keys, side="right").astype(np.int32))

    placed = rows.withColumn("segment", find(*KEY))
    sizes = sorted(map(tuple, placed.groupBy("segment").count().collect()))  # one row for each segment
    starts, before = [], 0
    for segment, size in sizes:
        if before < limit:
            starts.append((segment, before))
        before += size
    starts = F.broadcast(spark.createDataFrame(starts, "segment int, before long"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*KEY)) + F.col("before")
    sorted_rows = placed.join(starts, "segment").withColumn("rank", F.when(place <= limit, place))
    others = placed.join(starts, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return sorted_rows.select(*rows.columns, "rank").union(others.select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Rank the documents whose text resembles that of ``target``, and draw the first.

    ``docs`` needs a whole number ``doc_id`` and a ``text``; ``target`` a
    ``text``.  Of the documents with at least ``min_words`` words, ``percent``
    percent are drawn, rounded down.  Returns all rows and columns but the
    texts, which would be moved for nothing, and last a struct of ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which is null for
    documents that were not drawn.

    Null and empty texts have weight 0 and are not drawn while ``min_words`` is
    above 0.  Equal scores are ranked by ``doc_id``, nulls last; rows that repeat
    an id get ranks of their own.  Long texts are read a slice at a time.  An
    empty table gives no rows, and an empty target weighs features by how rare
    they are.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    others = [c for c in docs.columns if c.lower() != "text"]
    scored = docs.select(F.struct(*others).alias("doc"), "doc_id", weigh(F.col("text"), gains).alias("w"))
    scored = scored.withColumn("score", F.col("w.weight") + noise(F.col("doc_id"), seed))
    # Everything the order depends on: the highest score, then the smallest id.
    scored = written(
        scored.select(
            "doc",
            "w",
            (-F.col("score")).alias("falling"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "resampling-scores",
    )
    enough = F.col("w.n_words") >= min_words
    candidates = scored.where(enough)
    ranked = top_ranks(candidates, candidates.count() * percent // 100)
    ranked = ranked.union(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    measures = F.struct("w.*", (-F.col("falling")).alias("score"), "rank")
    return ranked.select("doc.*", measures.alias(unused_name(docs, "_resampled")))
