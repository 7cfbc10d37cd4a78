"""Deterministic sampling by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def bernoulli_by_key(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key with probability ``fraction``, decided by a seeded hash of the key.

    Rows with the same key are kept or dropped together, and the choice does
    not depend on partitioning, so a rerun or a retried task draws the same
    sample.
    """
    bucket = F.pmod(F.xxhash64(F.col(key_col), F.lit(seed)), F.lit(_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * _BUCKETS))))
