"""Applying a change feed (upserts and deletes) to a keyed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.functions.text import canonical_op
from salesfloor.sources import versioned

VALUE_COLUMNS = ["name", "address", "sales_amount"]


def last_changes(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The change with the highest ``seq`` per id, among valid operations.

    Operations are recognised after trimming and ignoring case; others are
    ignored, as are changes made after ``as_of``.  ``max_by`` is a grouped
    aggregate with a partial step, so an employee changed very often is
    reduced on the map side.
    """
    ops = changes.withColumn("_op", canonical_op("op")).where(F.col("_op").isin("upsert", "delete"))
    if as_of is not None:
        ops = ops.where(F.col("changed_at") <= F.lit(as_of))
    latest = ops.groupBy("id").agg(
        F.max_by(F.struct("seq", "_op", *VALUE_COLUMNS), F.col("seq")).alias("_c")
    )
    return latest.select("id", F.col("_c.seq").alias("seq"), F.col("_c._op").alias("op"),
                         *[F.col(f"_c.{c}").alias(c) for c in VALUE_COLUMNS])


def apply_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """The table after applying one last change per id.

    Ids without a change keep their rows as they are; a delete removes every
    row of the id; an upsert leaves exactly one row with the change's values.
    """
    untouched = base.join(latest.select(F.col("id").alias("_changed_id")), F.col("id") == F.col("_changed_id"), "left_anti")
    upserts = latest.where(F.col("op") == F.lit("upsert")).select("id", *VALUE_COLUMNS)
    return untouched.select("id", *VALUE_COLUMNS).unionByName(upserts)


def upsert_table(base: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Merge a change feed into a table whose exact repeated rows are collapsed first."""
    return apply_changes(base.select("id", *VALUE_COLUMNS).dropDuplicates(), last_changes(changes, as_of))


def upsert_table_in_place(
    spark: SparkSession, table_dir: str, changes: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """Merge a change feed into a versioned table and write the result as its next version.

    Returns the new version as written.
    """
    current = versioned.read_current(spark, table_dir)
    path = versioned.write_next(upsert_table(current, changes, as_of), table_dir)
    return spark.read.parquet(path)


UPSERT_EMPLOYEE_INFO_SQL = """
WITH base AS (SELECT DISTINCT id, name, address, sales_amount FROM employee_info),
ch AS (
  SELECT * FROM (
    SELECT id, lower(trim(op)) AS op, name, address, sales_amount,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS k
    FROM employee_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
  ) WHERE k = 1
)
SELECT * FROM base WHERE id NOT IN (SELECT id FROM ch)
UNION ALL
SELECT id, name, address, sales_amount FROM ch WHERE op = 'upsert'
"""
