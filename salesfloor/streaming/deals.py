"""Streaming jobs over the sales feed.

The feed replays sales, so every job drops copies with a streaming
``dropDuplicates`` on the sale id.  Its state lives in the checkpoint and is
spread over the shuffle partitions by id; with the RocksDB state store
provider it is kept on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.operators.ranking import best_per_group
from salesfloor.schemas import DEALS
from salesfloor.sources.tables import stream_source_path
from salesfloor.streaming.common import publish_each_batch, read_latest, run_available


def read_sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed as a stream of its Parquet files, oldest first."""
    reader = spark.readStream.schema(DEALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(source))


def land_sales_once(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every sale exactly once to a Parquet table.

    The file sink commits each batch in its metadata log together with the
    source offsets in the checkpoint, so a stop or a failure at any point and
    a restart with the same folders neither loses nor repeats a sale.
    Returns the target table.
    """
    stream = read_sales_stream(spark, source, files_per_batch).dropDuplicates(["id"])
    run_available(stream.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(DEALS).parquet(target)


def country_units(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running sales and units per country, each sale once, published after each batch."""
    totals = (
        read_sales_stream(spark, source, files_per_batch)
        .dropDuplicates(["id"])
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("quantity").cast("long").alias("units"))
    )
    run_available(totals.writeStream.outputMode("complete").foreachBatch(publish_each_batch(target)), checkpoint)
    return read_latest(spark, target)


def _leaders(per_caller: DataFrame) -> DataFrame:
    best = best_per_group(per_caller, ["country"], [F.desc_nulls_last("units"), F.asc("caller_id")])
    return best.select("country", "caller_id", "units")


def best_salesperson_board(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Live leader board: per country, the caller with the most units so far."""
    per_caller = (
        read_sales_stream(spark, source, files_per_batch)
        .dropDuplicates(["id"])
        .where(F.col("caller_id").isNotNull())
        .groupBy("country", "caller_id")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    writer = per_caller.writeStream.outputMode("complete").foreachBatch(publish_each_batch(target, _leaders))
    run_available(writer, checkpoint)
    return read_latest(spark, target)


# Reference SQL (DuckDB) for the final results of the sales streams.

_SALES_ONCE = "s AS (SELECT DISTINCT ON (id) * FROM deals)"

COUNTRY_UNITS_SQL = f"""
WITH {_SALES_ONCE}
SELECT country, count(*)::BIGINT AS deals, sum(quantity)::BIGINT AS units FROM s GROUP BY country
"""

BEST_SALESPERSON_BOARD_SQL = f"""
WITH {_SALES_ONCE}, g AS (
  SELECT country, caller_id, sum(quantity)::BIGINT AS units FROM s WHERE caller_id IS NOT NULL
  GROUP BY country, caller_id
)
SELECT country, caller_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY units DESC NULLS LAST, caller_id ASC) AS k FROM g
) WHERE k = 1
"""

SALES_ONCE_SQL = f"WITH {_SALES_ONCE} SELECT * FROM s"
