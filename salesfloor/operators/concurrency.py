"""How many intervals are open at each moment: a sweep over their starts and ends.

Moments are dealt into pieces of time.  Each piece is swept on its own, from the
number of intervals that are open when it begins, which comes from one total per
piece.  So no task sorts all moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.session import written


def open_at_starts(intervals: DataFrame, start: Column, end: Column, piece_seconds: int = 300) -> DataFrame:
    """For each moment at which intervals start: ``at``, ``started`` and ``open``.

    ``start`` and ``end`` are in microseconds; an interval holds its start but not
    its end.  ``started`` counts those that start then, ``open`` all that hold the
    moment.
    """
    edges = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(end.alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    moments = intervals.select(F.inline(edges)).groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    moments = written(moments.withColumn("piece", F.floor(F.col("at") / (piece_seconds * 1_000_000))), "moments")

    change = F.col("started") - F.col("ended")
    # One row for each piece of time, whatever the number of intervals.
    pieces = moments.groupBy("piece").agg(F.sum(change).alias("change"))
    before = F.sum("change").over(Window.orderBy("piece")) - F.col("change")
    so_far = F.sum(change).over(Window.partitionBy("piece").orderBy("at"))
    swept = moments.withColumn("so_far", so_far).join(pieces.select("piece", before.alias("before")), "piece")
    return swept.where("started > 0").select("at", "started", (F.col("before") + F.col("so_far")).alias("open"))
