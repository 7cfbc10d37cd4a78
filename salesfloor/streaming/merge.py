"""Applying the personal-data change feed as a stream.

The table is partitioned by a hash bucket of the employee id.  Each
micro-batch reads only the buckets its changes touch, merges the changes in
and replaces those buckets all at once, so a batch costs the size of the
buckets it touches, not of the whole table, and may stop at any moment.

Rows carry the ``seq`` of the change that produced them and deleted ids keep
a tombstone, so a change is applied only when it is newer than what the table
already holds: replaying a batch after a failure leaves the table as one clean
run would, and an out-of-date change never resurrects a deleted employee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.operators.merge import UPSERT_EMPLOYEE_INFO_SQL, VALUE_COLUMNS, last_changes
from salesfloor.schemas import EMPLOYEE_UPDATES
from salesfloor.session import checkpoint_root
from salesfloor.sources.partitions import is_published, read_partitions, replace_partitions
from salesfloor.sources.tables import stream_source_path
from salesfloor.streaming.common import run_available

TABLE_SCHEMA = "id long, name string, address string, sales_amount double, _seq long, _deleted boolean, bucket int"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _initial(base: DataFrame) -> DataFrame:
    return base.select("id", *VALUE_COLUMNS).dropDuplicates().select(
        "id", *VALUE_COLUMNS, F.lit(None).cast("long").alias("_seq"), F.lit(False).alias("_deleted")
    )


def merge_batch(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of the table after one batch of changes, for the ids of ``current``."""
    latest = last_changes(changes)
    applied = current.groupBy("id").agg(F.max("_seq").alias("_applied"))
    newer = latest.join(applied, "id", "left").where(
        F.col("_applied").isNull() | (F.col("seq") > F.col("_applied"))
    )
    untouched = current.join(newer.select(F.col("id").alias("_cid")), F.col("id") == F.col("_cid"), "left_anti")
    changed = newer.select(
        "id",
        *[F.when(F.col("op") == F.lit("upsert"), F.col(c)).alias(c) for c in VALUE_COLUMNS],
        F.col("seq").alias("_seq"),
        (F.col("op") == F.lit("delete")).alias("_deleted"),
    )
    return untouched.select("id", *VALUE_COLUMNS, "_seq", "_deleted").unionByName(changed)


def employee_info_merge(
    spark: SparkSession,
    base: DataFrame,
    source: str,
    table_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Merge the change feed into the personal-data table; return the current table.

    On first use the table is created from ``base`` with exact repeated rows
    collapsed.  ``buckets`` fixes the partitioning of the table for good; pick
    it so that one bucket is a comfortable file (a few hundred MB at most).
    """
    checkpoint_root(spark)
    if not is_published(spark, table_dir, 0):
        replace_partitions(spark, _initial(base).withColumn("bucket", _bucket(buckets)), table_dir, "bucket", 0)

    reader = spark.readStream.schema(EMPLOYEE_UPDATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_source_path(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [f"bucket={r[0]}" for r in batch.select(_bucket(buckets)).distinct().collect()]
        # Version 0 is the table before any change.
        current = read_partitions(spark, table_dir, TABLE_SCHEMA, touched, before=batch_id + 1)
        merged = merge_batch(current.drop("bucket"), batch).withColumn("bucket", _bucket(buckets))
        replace_partitions(spark, merged, table_dir, "bucket", batch_id + 1)

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    return current_table(spark, table_dir)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The personal-data table as it stands, without tombstones."""
    rows = read_partitions(spark, table_dir, TABLE_SCHEMA)
    return rows.where(~F.col("_deleted")).select("id", *VALUE_COLUMNS)


# Reference SQL (DuckDB): the table after all changes equals the batch merge.
EMPLOYEE_INFO_MERGE_SQL = UPSERT_EMPLOYEE_INFO_SQL
