"""Exact quantiles per group without sorting a whole group in one task.

A group may hold a third of all rows, so sorting it in one task (or keeping
all its values in one aggregation buffer, as ``percentile`` does) does not
scale.  Instead equal values are counted first, and the counts are dealt into
ranges of (group, value).  Running totals within each range, plus the rows of
the group in earlier ranges, give the ranks that every value covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.session import written


def counted_values(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Each different value ``_v`` of a group ``_g`` with its place among the group's rows.

    ``_c`` rows hold the value, ``_below`` rows a lower one, and ``_n`` is the size of
    the group.
    """
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("_all"))
    counts = values.groupBy(group.alias("_g"), F.col(value_col).cast("double").alias("_v")).agg(F.count("*").alias("_c"))
    # Written, so that a value keeps its range in both uses below.
    ranges = written(counts.repartitionByRange("_g", "_v").withColumn("_range", F.spark_partition_id()), "value-counts")

    in_group = Window.partitionBy("_g")
    totals = ranges.groupBy("_g", "_range").agg(F.sum("_c").alias("_rows"))
    totals = totals.select(
        "_g",
        "_range",
        F.sum("_rows").over(in_group).alias("_n"),
        (F.sum("_rows").over(in_group.orderBy("_range")) - F.col("_rows")).alias("_before"),
    )
    running = F.sum("_c").over(Window.partitionBy("_g", "_range").orderBy("_v")) - F.col("_c")
    ranked = ranges.withColumn("_earlier", running).join(totals, ["_g", "_range"])
    return ranked.select("_g", "_v", "_c", (F.col("_before") + F.col("_earlier")).alias("_below"), "_n")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_col: str = "n",
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    The p-quantile of n sorted values is the value at zero-based position
    ``p * (n - 1)``, interpolated between its neighbours when that position is
    fractional.  NULL values are skipped; groups without values have no row.
    """
    ranked = counted_values(df.where(F.col(value_col).isNotNull()), group_cols, value_col)
    below = F.col("_below")

    def value_at(position):
        return F.max(F.when((position >= below) & (position < below + F.col("_c")), F.col("_v")))

    quantiles = []
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        share = F.max(position - F.floor(position))
        quantiles.append((low + (high - low) * share).alias(name))
    out = ranked.groupBy("_g").agg(F.max("_n").alias(count_col), *quantiles)
    return out.select(*[F.col("_g")[c].alias(c) for c in group_cols], count_col, *names)
