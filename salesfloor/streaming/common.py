"""Running streams to the end of their input, and versioned result tables.

A result published after every micro-batch is written as a new version
folder named after the batch id.  Writing a version is idempotent: when a
batch is replayed after a failure it overwrites the same folder with the same
rows.  Readers take the newest complete version (one with a ``_SUCCESS``
marker), so they never see a half-written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesfloor.sources.versioned import latest_version, read_current, version_path, write_version

__all__ = ["latest_version", "publish_version", "read_latest", "run_available", "publish_each_batch", "version_path"]


def publish_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``table_dir`` for micro-batch ``batch_id``."""
    write_version(df, table_dir, batch_id)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a table published batch by batch."""
    return read_current(spark, table_dir)


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    Progress is kept in ``checkpoint_dir``: a rerun with the same folder picks
    up where the last run stopped.
    """
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def publish_each_batch(table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing every batch as a table version."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch if transform is None else transform(batch), table_dir, batch_id)

    return handle
