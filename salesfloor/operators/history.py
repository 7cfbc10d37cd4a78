"""The history of a keyed table: every version with the period in which it held.

The history is a table of its own that new changes are added to: they close the
version that was open before them and add their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfloor.functions.text import canonical_op
from salesfloor.operators.merge import VALUE_COLUMNS
from salesfloor.session import written
from salesfloor.sources import versioned

COLUMNS = ["id", "seq", *VALUE_COLUMNS, "valid_from", "valid_to"]


def first_versions(info: DataFrame) -> DataFrame:
    """The history before any change: each different row, open at both ends."""
    ends = [F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")]
    return info.select("id", F.lit(None).cast("long").alias("seq"), *VALUE_COLUMNS, *ends).distinct()


def with_next_change(changes: DataFrame, piece_changes: int = 100_000) -> DataFrame:
    """``changes`` with ``valid_to``: when the next change of the same id was made.

    Changes are taken in order of ``seq``.  An id with very many is not sorted by one
    task: its changes are cut into pieces by ``seq``, and the last one of each piece
    takes the time of the first one in the next.
    """
    cut = changes.withColumn("_piece", F.floor(F.col("seq") / piece_changes))
    by_id = Window.partitionBy("id").orderBy("_piece")
    firsts = cut.groupBy("id", "_piece").agg(F.min_by("changed_at", "seq").alias("_first"))
    firsts = firsts.select("id", "_piece", F.lead("_first").over(by_id).alias("_later"))
    following = F.lead("changed_at").over(Window.partitionBy("id", "_piece").orderBy("seq"))
    joined = cut.withColumn("_following", following).join(firsts, ["id", "_piece"])
    return joined.withColumn("valid_to", F.coalesce("_following", "_later")).select(*changes.columns, "valid_to")


def add_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with the upserts and deletes that are later than all it holds.

    Changes up to the history's last ``seq`` are taken as applied, so applying the
    same changes again alters nothing.  A delete only closes what was open.
    """
    last = history.agg(F.max("seq")).first()[0]
    ops = changes.withColumn("op", canonical_op("op")).where(F.col("op").isin("upsert", "delete"))
    new = ops if last is None else ops.where(F.col("seq") > last)
    new = written(with_next_change(new.select("seq", "id", "op", "changed_at", *VALUE_COLUMNS)), "new-changes")

    closing = new.groupBy(F.col("id").alias("_id")).agg(F.min_by("changed_at", "seq").alias("_closed"))
    open_now = history.where(F.col("valid_to").isNull())
    closed = open_now.join(closing, F.col("id") == F.col("_id"), "left").withColumn("valid_to", F.col("_closed"))
    upserts = new.where(F.col("op") == "upsert").withColumn("valid_from", F.col("changed_at"))
    return history.where(F.col("valid_to").isNotNull()).select(COLUMNS).union(closed.select(COLUMNS)).union(upserts.select(COLUMNS))


def update_history(spark: SparkSession, table_dir: str, info: DataFrame, changes: DataFrame) -> DataFrame:
    """Add new changes to a history table and return it as it then is.

    The table begins with the rows of ``info``.  Readers see the table before or
    after the update, never in between.
    """
    if versioned.latest_version(spark, table_dir) is None:
        versioned.write_next(first_versions(info), table_dir)
    versioned.write_next(add_changes(versioned.read_current(spark, table_dir), changes), table_dir)
    return versioned.read_current(spark, table_dir)


EMPLOYEE_INFO_HISTORY_SQL = """
WITH ch AS (
  SELECT *, lower(trim(op)) AS kind, lead(changed_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to
  FROM employee_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
), first_change AS (SELECT id, arg_min(changed_at, seq) AS at FROM ch GROUP BY id)
SELECT i.id, NULL::BIGINT AS seq, i.name, i.address, i.sales_amount,
       NULL::TIMESTAMPTZ AS valid_from, f.at AS valid_to
FROM (SELECT DISTINCT id, name, address, sales_amount FROM employee_info) i LEFT JOIN first_change f USING (id)
UNION ALL
SELECT id, seq, name, address, sales_amount, changed_at, valid_to FROM ch WHERE kind = 'upsert'
"""
