"""As-of join: for each row, the last event of the same key at or before its time.

One key may own a third of all rows, so its timeline is never sorted in one task.
Rows and events are cut into pieces of (key, time), and each piece is sorted on its
own.  What a piece needs from the past is a single event, the last one of the
pieces before it; that is found from one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.session import written


def last_event_before(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    tie: str,
    name: str = "event",
    piece_seconds: int = 3600,
) -> DataFrame:
    """``rows`` with a struct column ``name``: the event, or NULL where there is none.

    Among events at the same time, the one with the largest ``tie`` counts.  Rows
    without a key or a time have no event.  Events without either are left out.
    """
    matchable = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    # In structs, events are compared by time, then by tie.
    order = [event_time, tie, *[c for c in events.columns if c not in (event_time, tie)]]
    happened = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"),
        F.unix_micros(event_time).alias("_at"),
        F.struct(*order).alias("_event"),
        F.lit(None).cast(rows.schema).alias("_row"),
    )
    asked = rows.where(matchable).select(
        F.col(key).alias("_key"),
        F.unix_micros(row_time).alias("_at"),
        F.lit(None).cast(happened.schema["_event"].dataType).alias("_event"),
        F.struct(*rows.columns).alias("_row"),
    )
    piece = F.floor(F.col("_at") / (piece_seconds * 1_000_000))
    timeline = written(happened.union(asked).withColumn("_piece", piece), "timeline")

    pieces = timeline.groupBy("_key", "_piece").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_key", "_piece", F.max("_last").over(earlier).alias("_carried"))

    # Events come before rows of the same time.
    so_far = Window.partitionBy("_key", "_piece").orderBy("_at", F.col("_row").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_last", F.max("_event").over(so_far)).where(F.col("_row").isNotNull())
    found = found.join(pieces, ["_key", "_piece"]).select("_row.*", F.coalesce("_last", "_carried").alias(name))
    unmatchable = rows.where(~matchable).withColumn(name, F.lit(None).cast(found.schema[name].dataType))
    return found.union(unmatchable)
