"""Entry points: one function per job taking ``(spark, tables_dir)``.

Each reads the inputs it needs from a folder holding the tables as Parquet
(``employee_calls``, ``employee_info``, ``deals``, ``call_log``,
``employee_updates``, ``department_targets``) and returns the job's result as a DataFrame.  Jobs that
also write tables write them under a fresh folder in the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfloor.operators import history, merge
from salesfloor.operators.employees import employee_view as _employee_view
from salesfloor.plans import (
    approx,
    batch,
    call_planning,
    calls,
    companies,
    deals,
    employees,
    mart,
    models,
    nightly,
    profile,
    quality,
    reports,
    sharing,
    targets,
)
from salesfloor.schemas import EMPLOYEE_INFO, SCHEMAS
from salesfloor.session import work_dir
from salesfloor.sources import versioned
from salesfloor.sources.csv import read_csv, write_csv_folder, write_single_csv
from salesfloor.sources.sql import DEPARTMENT_BREAKDOWN_SPARK_SQL, run_sql
from salesfloor.sources.tables import read_table, table_path

MAILING_LIST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

# Reference SQL (DuckDB) for the round trip of the personal data through CSV.
EMPLOYEE_INFO_ROUND_TRIP_SQL = "SELECT id, name, address, sales_amount FROM employee_info"


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _employee_view(read_table(spark, tables_dir, "employee_calls"), read_table(spark, tables_dir, "employee_info"))


def _input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _view(spark, tables_dir) if name == "view" else read_table(spark, tables_dir, name)


def _on_tables(fn: Callable[..., DataFrame], *inputs: str) -> Callable[[SparkSession, str], DataFrame]:
    """Bind a ``DataFrame`` job to the named inputs of a folder of tables.

    ``inputs`` are table names, or ``"view"`` for the employee view.
    """

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(*[_input(spark, tables_dir, name) for name in inputs])

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# The team reports and their variants.

it_data = _on_tables(reports.it_data, "view")
department_breakdown = _on_tables(reports.department_breakdown, "view")
extra_insight_one = _on_tables(reports.extra_insight_one, "view")
extra_insight_two = _on_tables(reports.extra_insight_two, "view")
top_sellers_per_department = _on_tables(reports.top_sellers_per_department, "view")
address_components = _on_tables(reports.address_components, "employee_info")
best_salesperson = _on_tables(reports.best_salesperson, "deals", "view")


def marketing_address_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing addresses with the postcode taken by position."""
    return reports.marketing_address_info(_view(spark, tables_dir))


def marketing_postcode_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing addresses with the postcode found by its pattern."""
    return reports.marketing_address_info(_view(spark, tables_dir), method="pattern")


def top_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best performers per department, amounts compared as text."""
    return reports.top_performers(_view(spark, tables_dir))


def top_3_numeric_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best performers per department, amounts compared as numbers."""
    return reports.top_performers(_view(spark, tables_dir), amount_order="numeric")


def top_3_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best performers per department among those above a 75% success rate."""
    return reports.top_performers(_view(spark, tables_dir), min_rate=75.0, amount_order="numeric")


def top_3_most_sold_per_department_netherlands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three products with the most units sold in the Netherlands per caller department."""
    return reports.top_products(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "employee_calls"))


def top_3_products_per_country_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most-sold products per country and caller department."""
    return reports.top_products(
        read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "employee_calls"), country=None
    )


def department_breakdown_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department breakdown, written as Spark SQL over the tables registered as views."""
    return run_sql(spark, tables_dir, DEPARTMENT_BREAKDOWN_SPARK_SQL)


def mailing_list_all_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing list of every department, published as one CSV folder per department.

    Returns the published list read back from its folders.
    """
    return publish_mailing_list(reports.mailing_list(_view(spark, tables_dir)), work_dir(spark, "mailing_list"))


def publish_mailing_list(people: DataFrame, out: str) -> DataFrame:
    """Write a mailing list as one CSV folder per department and read it back.

    Folders are called ``department=in-<area>``, and ``department=none`` for
    people without one, so an empty area keeps a folder of its own.
    """
    department = F.coalesce(F.concat(F.lit("in-"), "area"), F.lit("none")).alias("department")
    write_csv_folder(people.select(*MAILING_LIST_SCHEMA.names, department), out, partition_by=["department"])
    return read_csv(people.sparkSession, out, MAILING_LIST_SCHEMA).select("area", "name", "address", "zipcode")


def employee_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared employee table, written once and read back by the reports."""
    out = work_dir(spark, "employee_view")
    _view(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Publishing.

def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report job over a folder of tables, publishing into a fresh folder."""
    return batch.run_all_reports(
        spark,
        table_path(tables_dir, "employee_calls"),
        table_path(tables_dir, "employee_info"),
        table_path(tables_dir, "deals"),
        work_dir(spark, "reports"),
        input_format="parquet",
    )


def publish_employee_info_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the personal data as one CSV file and return the file read back."""
    folder = work_dir(spark, "employee_info_export")
    path = write_single_csv(read_table(spark, tables_dir, "employee_info"), folder, "employee_info.csv")
    return read_csv(spark, path, EMPLOYEE_INFO)


# The sales feed.

deals_with_department = _on_tables(deals.deals_with_department, "deals", "view")
units_per_department_country = _on_tables(deals.units_per_department_country, "deals", "employee_calls")
best_salesperson_per_department = _on_tables(deals.best_salesperson_per_department, "deals", "employee_calls")
product_share_per_department = _on_tables(deals.product_share_per_department, "deals", "employee_calls")
unknown_callers = _on_tables(deals.unknown_callers, "deals", "employee_calls")
department_monthly_trend = _on_tables(deals.department_monthly_trend, "deals", "employee_calls")
caller_activity = _on_tables(deals.caller_activity, "deals")
top_companies_per_country = _on_tables(deals.top_companies_per_country, "deals")
repeat_companies = _on_tables(deals.repeat_companies, "deals")
monthly_units_per_product = _on_tables(deals.monthly_units_per_product, "deals")
recipient_age_bands = _on_tables(deals.recipient_age_bands, "deals")
returns_per_product = _on_tables(deals.returns_per_product, "deals")
company_caller_components = _on_tables(deals.company_caller_components, "deals")
caller_conversion_funnel = _on_tables(deals.caller_conversion_funnel, "call_log", "deals")


# The call log.

call_outcomes_per_department = _on_tables(calls.call_outcomes_per_department, "call_log", "employee_calls")
hourly_success_rate = _on_tables(calls.hourly_success_rate, "call_log")
caller_daily_activity = _on_tables(calls.caller_daily_activity, "call_log")
call_delivery_lag = _on_tables(calls.call_delivery_lag, "call_log")
sale_source_call = _on_tables(call_planning.sale_source_call, "deals", "call_log")
peak_concurrent_calls = _on_tables(call_planning.peak_concurrent_calls, "call_log")
call_volume_forecast = _on_tables(call_planning.call_volume_forecast, "call_log")


def call_stats_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call statistics rebuilt from the log, written as a call statistics table.

    The table has the columns of the call statistics input and is returned as
    written.
    """
    out = work_dir(spark, "call_stats")
    calls.call_stats_from_log(
        read_table(spark, tables_dir, "call_log"), read_table(spark, tables_dir, "employee_calls")
    ).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# The employee tables.

employees_without_info = _on_tables(employees.employees_without_info, "employee_calls", "employee_info")
employee_id_conflicts = _on_tables(employees.employee_id_conflicts, "employee_calls", "employee_info")
rate_histogram_per_department = _on_tables(employees.rate_histogram_per_department, "employee_calls")
postcode_region_counts = _on_tables(employees.postcode_region_counts, "view")
sales_amount_percentiles_per_department = _on_tables(employees.sales_amount_percentiles_per_department, "view")
sales_rate_regression = _on_tables(employees.sales_rate_regression, "view")


# Validation and merging.

def _validated(spark: SparkSession, validated: DataFrame, label: str) -> DataFrame:
    """Write validated rows to a new folder and return them as written."""
    return quality.write_validated(validated, work_dir(spark, label))


def ingest_employee_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the call statistics: validated table plus quarantine table."""
    rows = quality.validate_employee_calls(read_table(spark, tables_dir, "employee_calls"))
    return _validated(spark, rows, "ingest_employee_calls")


def ingest_employee_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the personal data: validated table plus quarantine table."""
    rows = quality.validate_employee_info(read_table(spark, tables_dir, "employee_info"))
    return _validated(spark, rows, "ingest_employee_info")


def ingest_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the sales feed: clean sales (each id once) plus quarantine table."""
    return _validated(spark, quality.validate_deals(read_table(spark, tables_dir, "deals")), "ingest_deals")


def ingest_call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the call log: clean calls (each id once) plus quarantine table."""
    return _validated(spark, quality.validate_call_log(read_table(spark, tables_dir, "call_log")), "ingest_call_log")


def upsert_employee_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the personal-data change feed into the personal data table.

    The personal data is kept as a versioned table (first version: the input
    as read); the merged table is written as its next version, which readers
    then take in place of the old one.  Rerunning with the same changes writes
    a version with the same rows.
    """
    table = work_dir(spark, "employee_info")
    versioned.write_next(read_table(spark, tables_dir, "employee_info"), table)
    return merge.upsert_table_in_place(spark, table, read_table(spark, tables_dir, "employee_updates"))


def employee_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the personal data with the period in which it held.

    Starts a history table with the personal data, adds the change feed and returns
    the table as written.
    """
    info, changes = (read_table(spark, tables_dir, name) for name in ("employee_info", "employee_updates"))
    return history.update_history(spark, work_dir(spark, "employee_info_history"), info, changes)


# Customer companies, targets and the data mart.

products_bought_together = _on_tables(companies.products_bought_together, "deals")
company_retention_cohorts = _on_tables(companies.company_retention_cohorts, "deals")
company_value_scores = _on_tables(companies.company_value_scores, "deals")
company_name_matches = _on_tables(companies.company_name_matches, "deals")
department_targets_attainment = _on_tables(
    targets.department_targets_attainment, "deals", "employee_calls", "department_targets"
)


def company_next_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products to offer next to each company, with their quality written beside."""
    return companies.company_next_products(read_table(spark, tables_dir, "deals"), work_dir(spark, "offer_quality"))


def sales_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales data mart and return its sales with the names of all dimensions."""
    folder = work_dir(spark, "sales_mart")
    mart.build_mart(*[read_table(spark, tables_dir, n) for n in ("deals", "employee_calls", "employee_info")], folder)
    return mart.read_mart(spark, folder)


def shareable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed for outside partners.

    The key for codes of people comes from the environment variable
    ``SALESFLOOR_PARTNER_KEY``; without one, each run draws a new key.
    """
    key = os.environb.get(b"SALESFLOOR_PARTNER_KEY") or secrets.token_bytes(32)
    return sharing.shareable_sales(read_table(spark, tables_dir, "deals"), key)


# Whole loads.

def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, repeats, spellings and ranges of every column of the six inputs."""
    return profile.profile_tables({name: read_table(spark, tables_dir, name) for name in SCHEMAS})


def nightly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job into new folders; returns the published department breakdown."""
    calls, info, changes, sales = (
        read_table(spark, tables_dir, name) for name in ("employee_calls", "employee_info", "employee_updates", "deals")
    )
    return nightly.nightly_reports(calls, info, changes, sales, work_dir(spark, "nightly"), work_dir(spark, "reports"))


# Approximate summaries and samples.

approx_distinct_companies_per_country = _on_tables(approx.approx_distinct_companies_per_country, "deals")
approx_distinct_recipients_per_caller = _on_tables(approx.approx_distinct_recipients_per_caller, "deals")
approx_top_products_per_country = _on_tables(approx.approx_top_products_per_country, "deals")
sample_deals_per_country = _on_tables(approx.sample_deals_per_country, "deals")
approx_median_call_duration_per_department = _on_tables(
    approx.approx_median_call_duration_per_department, "call_log", "employee_calls"
)
approx_sales_amount_quartiles_per_department = _on_tables(approx.approx_sales_amount_quartiles_per_department, "view")


# Models.

performer_segments = _on_tables(models.performer_segments, "view")
call_success_model = _on_tables(models.call_success_model, "call_log", "employee_calls")
