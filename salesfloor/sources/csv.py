"""CSV input and single-file CSV output.

Files are UTF-8 with a header line and commas; a field holding a comma,
double quote or line break is quoted, inner quotes are doubled, NULL is an
empty unquoted field and an empty string is an empty quoted field.  Outer
spaces are kept on write (Spark's writer would trim them by default) and
timestamps carry microseconds and a UTC offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from salesfloor.session import work_dir
from salesfloor.sources import files

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# On read, an unquoted empty field is NULL and a quoted one an empty string.
# The parser reports unquoted empties as ``nullValue``, so that value must not
# be the empty string, or both kinds would become NULL.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema: no type-inference pass.

    With ``line_breaks``, quoted fields may hold line breaks, and each file is
    read by one task.  Turn it off for large files without such fields: these
    are then read in parallel.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", line_breaks).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV of unknown layout: names from the header, types inferred.

    Inference costs an extra pass over the data; use ``read_csv`` whenever
    the layout is known.  ``line_breaks`` is as there.
    """
    return spark.read.options(**READ_OPTIONS).options(multiLine=line_breaks, inferSchema=True).csv(path)


def write_csv_folder(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table as CSV part files in parallel, replacing the folder."""
    writer = df.write.options(**WRITE_OPTIONS).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(folder)


def stage_single_csv(df: DataFrame, order: Sequence[Column] = ()) -> str:
    """Write a table as one CSV file in a fresh staging folder; return its path.

    The upstream plan runs in parallel; only the final write is one task.  With
    ``order`` the file is written in that order.  An empty table gives a file
    holding only the header.
    """
    spark = df.sparkSession
    staging = work_dir(spark, "csv-staging")
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(staging)
    parts = [n for n in files.list_files(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        # An empty result may leave no part file; write the header ourselves.
        header = spark.createDataFrame([], df.schema)
        files.remove_own(spark, staging)
        header.coalesce(1).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(staging)
        parts = [n for n in files.list_files(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {parts}")
    return f"{staging}/{parts[0]}"


def publish_file(spark: SparkSession, staged_file: str, folder: str, file_name: str) -> str:
    """Move a staged file to ``<folder>/<file_name>``, replacing any earlier one.

    The staging folder it came from is removed.  Nothing else is written to the
    target folder, so it never holds partial, temporary or marker files.
    """
    if not file_name or "/" in file_name or file_name in (".", ".."):
        raise ValueError(f"bad file name {file_name!r}")
    target = f"{folder.rstrip('/')}/{file_name}"
    files.make_dirs(spark, folder)
    files.replace_file(spark, staged_file, target)
    files.remove_own(spark, staged_file.rsplit("/", 1)[0])
    return target


def write_single_csv(df: DataFrame, folder: str, file_name: str, order: Sequence[Column] = ()) -> str:
    """Publish a table as exactly one named CSV file with a header.

    The file is written completely in a staging folder under the session's
    checkpoint folder and then renamed onto ``<folder>/<file_name>``, so an
    earlier file is replaced only by a complete new one.
    """
    staged = stage_single_csv(df, order)
    return publish_file(df.sparkSession, staged, folder, file_name)
