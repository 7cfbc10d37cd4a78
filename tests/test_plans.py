"""Physical plans: filters reach the Parquet scan and scans read only the columns a job uses."""

import re

from pyspark.sql import functions as F

from salesfloor.plans import deals, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_filters_are_pushed_into_the_scans(spark, sf001):
    assert "EqualTo(country,Netherlands)" in _plan(jobs.top_3_most_sold_per_department_netherlands(spark, sf001))
    assert "EqualTo(area,Marketing)" in _plan(jobs.marketing_address_info(spark, sf001))
    assert "EqualTo(area,IT)" in _plan(jobs.it_data(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    for schema in _read_schemas(_plan(jobs.caller_activity(spark, sf001))):
        assert "company" not in schema and "recipient" not in schema and "age" not in schema
    for schema in _read_schemas(_plan(jobs.hourly_success_rate(spark, sf001))):
        assert "caller_id" not in schema and "duration_s" not in schema
    schemas = _read_schemas(_plan(jobs.department_breakdown(spark, sf001)))
    assert all("address" not in s and "name" not in s for s in schemas)


def test_facts_are_aggregated_before_the_department_join(spark, sf001):
    plan = _plan(jobs.units_per_department_country(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:] or "partial_count" in plan[join_at:]


def test_a_hot_callers_sales_are_split_in_the_join(spark):
    sales = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 200).alias("caller_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("company"),
    )
    calls = spark.range(200).withColumn("area", F.lit("IT"))
    people = calls.join(spark.range(200).withColumn("name", F.lit("A")), "id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200000",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = deals.deals_with_department(sales, people)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
