"""Pairs of texts that are one edit apart, found with joins on equal keys.

Texts that differ in one replaced character are equal once that place is left
out; where one character is added, leaving it out gives the other text.  So each
text meets its partners under the keys that it has without one of its characters.
Few texts share a key, as they differ in one character only, and every pair that
meets is a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.session import written


def one_edit_pairs(texts: DataFrame, col: str) -> DataFrame:
    """``<col>_a`` and ``<col>_b`` for all pairs of the different texts in ``col``
    that one added, dropped or replaced character sets apart, each pair once.
    """
    text, a, b = F.col(col), f"{col}_a", f"{col}_b"
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    at = texts.select(text, F.explode(places).alias("place"))
    rest = F.concat(F.substring(text, F.lit(1), F.col("place") - 1), F.substring(text, F.col("place") + 1, F.length(text)))
    shorter = written(at.select(text, "place", rest.alias("rest")), "shorter-texts")

    other = shorter.withColumnRenamed(col, b)
    replaced = shorter.withColumnRenamed(col, a).join(other, ["place", "rest"]).where(F.col(a) < F.col(b)).select(a, b)
    dropped = shorter.select(text.alias(a), F.col("rest").alias(b)).distinct()
    return replaced.union(dropped.join(texts.select(text.alias(b)), b, "left_semi").select(a, b))
