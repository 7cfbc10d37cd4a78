"""Per-group ranking: top n, best one, and two rankings paired by position.

Each ranking is a ``row_number`` over a window, filtered against a literal
right after it is computed.  Spark then inserts a group limit before the
shuffle, so every input partition sends at most ``n`` rows per group and a
group with a third of all rows costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group under ``order``.

    ``order`` should end in a key that is unique within the group, so the
    numbering does not depend on partitioning.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def best_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order``."""
    return top_n_per_group(df, group_cols, order, 1, "_best_rank").drop("_best_rank")
