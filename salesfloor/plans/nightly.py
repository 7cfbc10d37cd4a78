"""The nightly job: from raw exports to reports that count clean rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesfloor.operators import merge
from salesfloor.plans import batch, quality, reports
from salesfloor.sources import versioned
from salesfloor.sources.csv import read_csv

BREAKDOWN = T.StructType([T.StructField(c, T.StringType()) for c in ("area", "sales_amount", "calls_successful_perc")])


def nightly_reports(
    calls: DataFrame, info: DataFrame, changes: DataFrame, sales: DataFrame, tables_folder: str, output_folder: str
) -> DataFrame:
    """Apply changes of personal data, set bad rows aside and publish the eight reports.

    ``tables_folder`` must be new.  It receives the personal data with all changes
    (``personal_data``) and the validated inputs (``employee_info``,
    ``employee_calls``, ``deals``), each with its clean rows under ``status=clean``
    and the others, with reasons, under ``status=quarantined``.  Reports are replaced
    last, all at once, so a job that fails leaves the earlier ones.  Returns the
    published department breakdown.
    """
    spark, folder = calls.sparkSession, tables_folder.rstrip("/")
    versioned.write_next(info, f"{folder}/personal_data")
    merged = merge.upsert_table_in_place(spark, f"{folder}/personal_data", changes)
    validated = {
        "employee_calls": quality.validate_employee_calls(calls),
        "employee_info": quality.validate_employee_info(merged),
        "deals": quality.validate_deals(sales),
    }
    clean = [quality.split_by_status(quality.write_validated(rows, f"{folder}/{name}"))[0] for name, rows in validated.items()]
    batch.run_reports(*clean, output_folder)
    return read_csv(spark, f"{output_folder.rstrip('/')}/department_breakdown/department_breakdown.csv", BREAKDOWN)


# Reference SQL (DuckDB): the department breakdown of clean rows.
NIGHTLY_BREAKDOWN_SQL = f"""
WITH merged AS ({merge.UPSERT_EMPLOYEE_INFO_SQL}),
clean_info AS (SELECT * FROM ({quality.INGEST_EMPLOYEE_INFO_SQL.replace("FROM employee_info", "FROM merged")}) WHERE status = 'clean'),
clean_calls AS (SELECT * FROM ({quality.INGEST_EMPLOYEE_CALLS_SQL}) WHERE status = 'clean')
SELECT * FROM ({reports.DEPARTMENT_BREAKDOWN_SQL.replace("employee_calls", "clean_calls").replace("employee_info", "clean_info")})
"""
