"""Sessions of events per key: runs with no gap over a limit, computed in two levels.

One key may own a third of all events, so its timeline is never sorted in
one task.  Events are first cut into segments within (key, time bucket)
pieces, in parallel; each piece contributes a handful of segment rows (first
and last event time plus partial sums).  Segments are then stitched per key:
a segment joins the previous one when it starts within the gap of the
previous segment's last event.  That pass sorts a few segments per bucket, so
its size grows with the time span, not with the event count.

Segments depend only on the events of their own (key, bucket), which lets a
stream keep a segments table and recompute just the pieces new events touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_KEYS = ["_k", "_b"]


def segments(
    events: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    sums: dict[str, Column],
    bucket_seconds: int = 3600,
    id_col: str | None = None,
) -> DataFrame:
    """Segments of each (key, bucket): runs of events with no gap over the limit.

    Columns: ``_k`` (key), ``_b`` (bucket number), ``_first`` and ``_last``
    (event times in microseconds), ``_events`` and the summed columns.  With
    ``id_col``, events of a piece with equal ids are copies and count once.
    """
    gap_us = gap_seconds * 1_000_000
    ev = events.select(
        F.col(key_col).alias("_k"),
        F.unix_micros(F.col(time_col)).alias("_t"),
        *[expr.alias(name) for name, expr in sums.items()],
        *([F.col(id_col).alias("_id")] if id_col else []),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    if id_col:
        # Copies are dropped where their piece is, so events are moved once.
        ev = ev.repartition("_k", "_b").dropDuplicates(["_k", "_b", "_id"])
    w = Window.partitionBy("_k", "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap_us)), 1).otherwise(0))
    ev = ev.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ev.groupBy("_k", "_b", "_seg").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(n).alias(n) for n in sums],
    )


def stitch(segs: DataFrame, key_col: str, gap_seconds: int, names: Sequence[str]) -> DataFrame:
    """Sessions from segments: key, ``session_start``, ``last_event``, ``events`` and the sums."""
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy("_k").orderBy("_first", "_b", "_seg")
    prev_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    segs = segs.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_us)), 1).otherwise(0)
    )
    segs = segs.withColumn("_sess", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = segs.groupBy("_k", "_sess").agg(
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
        F.sum("_events").alias("events"),
        *[F.sum(n).alias(n) for n in names],
    )
    return out.select(
        F.col("_k").alias(key_col),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("last_event"),
        "events",
        *names,
    )


def sessionize(
    events: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    sums: dict[str, Column],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: key, ``session_start``, ``last_event`` and the summed columns.

    Two consecutive events of a key are in the same session when the later one
    starts at most ``gap_seconds`` after the earlier one.  ``sums`` maps output
    names to per-event numeric expressions that are added up per session.
    """
    segs = segments(events, key_col, time_col, gap_seconds, sums, bucket_seconds)
    return stitch(segs, key_col, gap_seconds, list(sums))
