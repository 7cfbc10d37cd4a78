"""The input tables of a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesfloor.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the inputs from Parquet with its declared schema.

    The schema is given, so Spark reads no footer to infer it, and columns a
    job does not use are pruned from the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts for a single file or a folder.

    A file stream source needs a folder or a glob; a single file is turned
    into a glob that matches only itself.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and "*" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one of the inputs as a stream of its files, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(table_path(folder, name)))
