"""Partitioned tables whose partitions are replaced as a whole, and all at once.

A batch writes the partitions it changes to a folder of its own,
``data/version=<n>/<column>=<value>``.  Then it publishes, under ``current``,
which version holds each partition.  Readers follow the newest complete
listing, so a job may stop at any moment: the table stays as the last batch
left it, and the repeated batch starts from there.  Replaced versions stay on
disk.

The listing has one row for each partition, so it suits days or hash buckets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salesfloor.sources import files
from salesfloor.sources.versioned import latest_version, version_path, write_version


def current_partitions(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[str, int]:
    """The version that holds each partition, by the name of its folder.

    With ``before``, as it was before that version.
    """
    path = latest_version(spark, f"{table_dir.rstrip('/')}/current", before)
    if path is None:
        return {}
    rows = spark.read.schema("partition string, version long").parquet(path).collect()
    return {r["partition"]: r["version"] for r in rows}


def read_partitions(
    spark: SparkSession, table_dir: str, schema: str, names: Iterable[str] | None = None, before: int | None = None
) -> DataFrame:
    """The table's rows, or those of the named partitions; no other file is listed or read."""
    held = current_partitions(spark, table_dir, before)
    data = f"{table_dir.rstrip('/')}/data"
    wanted = held if names is None else held.keys() & set(names)
    paths = [f"{data}/version={held[name]}/{name}" for name in sorted(wanted)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).drop("version")


def replace_partitions(spark: SparkSession, rows: DataFrame, table_dir: str, column: str, version: int) -> None:
    """Replace the partitions that ``rows`` falls in by ``rows``, as version ``version``.

    ``rows`` may read the table as it was before that version.  A large
    partition is written by several tasks where adaptive execution is on.
    """
    folder = f"{table_dir.rstrip('/')}/data/version={version}"
    rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(folder)
    fresh = [name for name in files.list_entries(spark, folder) if name.startswith(f"{column}=")]
    held = current_partitions(spark, table_dir, version) | dict.fromkeys(fresh, version)
    listing = spark.createDataFrame(sorted(held.items()), "partition string, version long")
    write_version(listing.coalesce(1), f"{table_dir.rstrip('/')}/current", version)


def is_published(spark: SparkSession, table_dir: str, version: int) -> bool:
    listing = version_path(f"{table_dir.rstrip('/')}/current", version)
    return files.exists(spark, f"{listing}/_SUCCESS")
