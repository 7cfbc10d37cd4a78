"""Approximate summaries with bounded memory, and a reproducible sample.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a fixed-size,
mergeable summary per group, combined partially before the shuffle, so a
caller with a third of all sales costs one sketch per task.  Sketches of
disjoint parts merge (``hll_union_agg``) into the sketch of the whole, which
lets daily summaries be rolled up without rereading the sales.  Quantiles use
``percentile_approx``, whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.operators.employees import with_caller_department
from salesfloor.operators.sampling import bernoulli_by_key
from salesfloor.plans.calls import calls_once
from salesfloor.plans.deals import sales_once

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_sketches(df: DataFrame, group_col: str, value_col: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A HyperLogLog sketch of the distinct non-NULL values per group."""
    return df.groupBy(group_col).agg(F.hll_sketch_agg(F.col(value_col), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge sketches of disjoint parts into one sketch per group."""
    return sketches.groupBy(group_col).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketches: DataFrame, group_col: str, out_col: str) -> DataFrame:
    return sketches.select(group_col, F.hll_sketch_estimate("sketch").alias(out_col))


def approx_distinct_companies_per_country(deals: DataFrame) -> DataFrame:
    """Estimated distinct companies per country, from one sketch per country."""
    return estimate(distinct_sketches(deals, "country", "company"), "country", "companies_estimate")


def approx_distinct_recipients_per_caller(deals: DataFrame) -> DataFrame:
    """Estimated distinct recipients per caller."""
    callers = deals.where(F.col("caller_id").isNotNull())
    return estimate(distinct_sketches(callers, "caller_id", "recipient"), "caller_id", "recipients_estimate")


def approx_median_call_duration_per_department(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Median talk time of connected calls per caller department (the lower one of two).

    Calls are counted per caller and duration before they meet the employees,
    so a hot caller brings one row per distinct duration to the join.  Durations
    are whole seconds, so a department has few distinct ones to rank.
    """
    connected = calls_once(log, "caller_id", "duration_s").where(F.col("duration_s") > 0)
    per_caller = connected.groupBy("caller_id", "duration_s").agg(F.count("*").alias("n"))
    lengths = with_caller_department(per_caller, calls).groupBy("area", "duration_s").agg(F.sum("n").alias("n"))
    in_area = Window.partitionBy("area")
    ranked = lengths.select(
        "area",
        "duration_s",
        F.sum("n").over(in_area).alias("calls"),
        F.sum("n").over(in_area.orderBy("duration_s")).alias("upto"),
    )
    upper_half = ranked.where(2 * F.col("upto") >= F.col("calls"))
    return upper_half.groupBy("area", "calls").agg(F.min("duration_s").cast("int").alias("median_s"))


def approx_sales_amount_quartiles_per_department(view: DataFrame) -> DataFrame:
    """Approximate quartiles of sales amounts per department."""
    q = F.percentile_approx("sales_amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        view.where(F.col("sales_amount").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"))
        .select("area", "employees", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    )


def approx_top_products_per_country(deals: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Products making up at least ``min_share`` of the units sold in a country.

    Units are summed per (country, product) with a partial aggregate, so each
    task holds at most one counter per pair it sees and the shuffle carries
    one row per pair; the country totals are a grouped sum joined back.
    The units reported are exact.
    """
    per_product = (
        sales_once(deals, "country", "product_sold", "quantity")
        .where((F.col("quantity") > 0) & F.col("product_sold").isNotNull())
        .groupBy("country", "product_sold")
        .agg(F.sum("quantity").cast("long").alias("units_estimate"))
    )
    totals = per_product.groupBy(F.col("country").alias("_country")).agg(F.sum("units_estimate").alias("_total"))
    joined = per_product.join(totals, per_product["country"].eqNullSafe(totals["_country"]), "left")
    return joined.where(F.col("units_estimate") >= F.col("_total") * F.lit(min_share)).select(
        "country", "product_sold", "units_estimate"
    )


def sample_deals_per_country(deals: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of sales, each sale once.

    Whether a sale is kept depends only on its id and the seed, so the sample
    does not depend on partitioning or retries, is drawn independently within
    every country, and replayed copies of a sale are kept or dropped together.
    Sampling before removing copies means only the kept one percent is
    shuffled.
    """
    return bernoulli_by_key(deals, "id", fraction, seed).distinct()
