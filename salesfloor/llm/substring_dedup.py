"""Removal of byte passages that occur earlier in the corpus.

A suffix array of the corpus would show equal passages as neighbours.  Only
equality over ``LENGTH`` bytes matters here, so positions are put into buckets
by the identifier of a short passage, and buckets are refined by identifiers of
passages at later offsets.  An identifier of twice the length comes from two of
half the length, so each refinement uses the one before.

Not every position needs a bucket.  Of the half-length passages in a window of
``LENGTH`` bytes, the one with the lowest identifier is its anchor.  Equal
windows have equal anchors, so neighbouring windows with the same anchor form a
block that goes into one bucket.  Within a bucket, blocks that are equal as a
whole are settled at once; only the first of each kind is taken apart, window
by window, where the bucket holds other kinds too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.llm.common import number_rows, unused_name
from salesfloor.llm.url_filter import listed
from salesfloor.session import written

LENGTH = 100
HALF = LENGTH // 2
#: Bytes whose identifiers are computed at once.
PIECE = 1 << 19

BYTES = np.random.default_rng(7).integers(0, 2**63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
FIRST, SECOND, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(31)

ROWS = "array<struct<key:long,kind:long,start:int,size:int>>"
CUT = "struct<kept:binary,n_removed:long,n_spans:long>"
ROW_TYPE = pa.struct([("key", pa.int64()), ("kind", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The identifiers of passages from those of their two halves."""
    both = first * FIRST + second
    both ^= both >> SHIFT
    both *= SECOND
    return both


def identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``HALF`` and ``LENGTH`` bytes from each position on."""
    ids, size = BYTES[data], 1
    while 2 * size < HALF:
        ids, size = joined(ids[:-size], ids[size:]), 2 * size
    rest = HALF - size
    half = joined(ids[:-rest], ids[rest:])
    return half, joined(half[:-HALF], half[HALF:])


def blocks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of windows with one anchor: start, size, anchor and kind.

    ``ends`` are the ends of the texts in ``data``; no window crosses one.
    """
    if len(data) < LENGTH:
        return tuple(np.array([], t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    half, whole = identifiers(data)
    bits = np.uint64(len(data).bit_length())
    # The lowest identifier, the leftmost of equals, with its place in the last bits.
    low = half >> bits << bits | np.arange(len(half), dtype=np.uint64)
    size, window = 1, LENGTH - HALF + 1
    while 2 * size <= window:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if rest := window - size:
        low = np.minimum(low[:-rest], low[rest:])
    anchor = (low & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    valid = np.ones(len(anchor) + LENGTH, np.int8)
    for back in range(1, LENGTH):
        valid[ends[ends >= back] - back] = 0
    valid = valid[: len(anchor)].astype(bool)
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])])
    start = np.flatnonzero(change)
    size = np.diff(start, append=len(anchor))
    start, size = start[valid[start]], size[valid[start]]
    kind = joined(joined(whole[start], whole[start + size - 1]), size.astype(np.uint64))
    return start, size, half[anchor[start]], kind


def _settle(doc, start, size, key, kind, rank, count) -> pa.ListArray:
    """Rows for each text.  Those that the same batch holds earlier are settled
    here: they get a negative size, and neighbours become one row."""
    order = np.lexsort([start, rank[doc]])
    _, first = np.unique(joined(key, kind)[order], return_index=True)
    late = np.ones(len(order), bool)
    late[order[first]] = False
    order = np.lexsort([start, doc])
    doc, start, size, key, kind, late = (x[order] for x in (doc, start, size, key, kind, late))
    follows = late[1:] & late[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + size[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~follows])) if len(doc) else np.array([], np.int64)
    total = np.add.reduceat(size, head) if len(head) else size
    doc, start, key, kind, late = (x[head] for x in (doc, start, key, kind, late))
    # Settled rows have nobody to meet, so they spread over all tasks.
    key = np.where(late, joined(joined(key, rank[doc].astype(np.uint64)), start.astype(np.uint64)), key)
    columns = [key.view(np.int64), kind.view(np.int64), start.astype(np.int32), np.where(late, -total, total).astype(np.int32)]
    bounds = np.searchsorted(doc, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(map(pa.array, columns), fields=list(ROW_TYPE)))


def _ranks(ids: pa.Array, rows: pa.Array) -> np.ndarray:
    """Places of the texts in the order of the corpus; null ids come last."""
    values = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    out = np.empty(len(values), np.int64)
    out[np.lexsort([rows.to_numpy(zero_copy_only=False), values])] = np.arange(len(values))
    return out


def _raw(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts as bytes, with the number of the first."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= PIECE:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def _block_rows(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for rows, ids, texts in batches:
        found = []
        for first, some in _raw(texts):
            ends = np.cumsum([len(t) for t in some])
            start, size, key, kind = blocks(np.frombuffer(b"".join(some), np.uint8), ends)
            doc = np.searchsorted(ends, start, "right")
            found.append((doc + first, start - np.concatenate([[0], ends])[doc], size, key, kind))
        columns = [np.concatenate(c) for c in zip(*found)]
        yield _settle(*columns, _ranks(ids, rows), len(texts)) if columns else pa.array([], pa.list_(ROW_TYPE))


def _window_rows(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for rows, ids, texts, opened in batches:
        found = [(np.array([], np.int64), np.array([], np.int64), np.array([], np.uint64))]
        for i, (text, spans) in enumerate(zip(texts, opened)):
            _, whole = identifiers(np.frombuffer(text.as_py().encode(), np.uint8))
            start, size = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("start", "size"))
            at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
            found.append((np.full(len(at), i), at, whole[at]))
        doc, start, key = (np.concatenate(c) for c in zip(*found))
        yield _settle(doc, start, np.ones_like(start), key, np.zeros_like(key), _ranks(ids, rows), len(texts))


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for texts, removed in batches:
        out = []
        for text, spans in zip(texts, removed):
            raw, at, kept, count = (text.as_py() or "").encode(), 0, [], 0
            for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                if span["start"] > at or not count:
                    kept.append(raw[at : span["start"]])
                    count += 1
                at = max(at, span["start"] + span["size"] + LENGTH - 1)
            kept = b"".join([*kept, raw[at:]])
            out.append({"kept": kept, "n_removed": len(raw) - len(kept), "n_spans": count})
        yield pa.array(out, kind)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that an earlier occurrence of ``LENGTH`` bytes covers.

    Earlier means in a text with a smaller doc_id, or before in the same text;
    rows that share an id count in table order, and null ids come last.  Returns
    ``docs`` with a last struct column: kept (the remaining bytes), n_removed
    and n_spans.  A null text has no bytes.
    """
    row, cut = unused_name(docs, "_row"), unused_name(docs, "_cut")
    numbered = number_rows(docs, row)
    texts = numbered.select(F.col(row).alias("row"), "doc_id", "text")
    place = [F.col("doc_id").asc_nulls_last(), "row", "start"]

    found = texts.select("row", "doc_id", F.explode(F.arrow_udf(_block_rows, ROWS)("row", "doc_id", "text")).alias("b")).select("row", "doc_id", "b.*")
    bucket = Window.partitionBy("key")
    nth = F.row_number().over(Window.partitionBy("key", "kind").orderBy(*place))
    refined = found.withColumn("mixed", F.min("kind").over(bucket) != F.max("kind").over(bucket)).withColumn("nth", nth)
    known = refined.select("row", "start", F.abs("size").alias("size"), ((F.col("size") < 0) | (F.col("nth") > 1)).alias("late"), "mixed")
    known = written(known.where("late or mixed"), "passage-blocks")

    # Only texts with open blocks are read again, and only their open windows compared.
    opened = known.where("not late").groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    asked = listed(texts.withColumn("key", F.col("row").cast("string")), opened.select(F.col("row").cast("string").alias("key")), "key")
    asked = asked.where(F.col(asked.columns[-1])).select("row", "doc_id", "text").join(opened, "row")
    windows = asked.select("row", "doc_id", F.explode(F.arrow_udf(_window_rows, ROWS)("row", "doc_id", "text", "spans")).alias("b")).select("row", "doc_id", "b.*")
    nth = F.row_number().over(Window.partitionBy("key").orderBy(*place))
    repeated = windows.withColumn("nth", nth).where("size < 0 or nth > 1").select("row", "start", F.abs("size").alias("size"))
    repeated = written(known.where("late").select("row", "start", "size").unionByName(repeated), "passage-repeats")

    spans = repeated.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "size")).alias(cut))
    return numbered.join(spans, row, "left").withColumn(cut, F.arrow_udf(_cut, CUT)("text", cut)).select(*docs.columns, cut)
