"""Tables kept as numbered versions, for replacing a table without a window of absence.

A table folder holds version folders ``v000000000000``, ``v000000000001``...
Each is a complete Parquet table; a version counts once its ``_SUCCESS``
marker is written, so readers always take a whole version and a crashed
writer leaves only an incomplete folder that readers skip.  Writing a version
with the same number again overwrites it with the same rows, which makes
replayed streaming batches harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesfloor.sources import files

_PREFIX = "v"


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:012d}"


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return path


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in files.list_entries(spark, table_dir):
        if name.startswith(_PREFIX) and name[1:].isdigit():
            if files.exists(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Path of the newest complete version, optionally older than ``before``."""
    versions = [v for v in complete_versions(spark, table_dir) if before is None or v < before]
    return version_path(table_dir, versions[-1]) if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version in {table_dir}")
    return spark.read.parquet(path)


def write_next(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the version after the newest complete one.

    ``df`` may read the current version: it is written to a new folder, never
    over the data it reads.
    """
    versions = complete_versions(df.sparkSession, table_dir)
    return write_version(df, table_dir, versions[-1] + 1 if versions else 0)
