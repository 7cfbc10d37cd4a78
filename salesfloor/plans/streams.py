"""Entry points of the streaming jobs over a folder of tables.

Each job streams its input table from the folder to the end, keeping its
checkpoint and results under a fresh folder of the session's checkpoint
folder, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesfloor.session import work_dir
from salesfloor.sources.tables import read_table, table_path
from salesfloor.streaming import calls, deals, merge


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = work_dir(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def stream_department_call_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running calls and sales per caller department from the call stream, each call once."""
    target, ckpt = _dirs(spark, "department_call_totals")
    return calls.department_call_totals(
        spark, table_path(tables_dir, "call_log"), read_table(spark, tables_dir, "employee_calls"), target, ckpt
    )


def stream_hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per event-time hour and outcome, each hour closed once two hours after it ends; later records dropped."""
    target, ckpt = _dirs(spark, "hourly_outcomes")
    return calls.hourly_outcomes(spark, table_path(tables_dir, "call_log"), target, ckpt)


def stream_sliding_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, sales and success percentage per department over one-hour windows sliding every 15 minutes."""
    target, ckpt = _dirs(spark, "sliding_success_rate")
    return calls.sliding_success_rate(
        spark, table_path(tables_dir, "call_log"), read_table(spark, tables_dir, "employee_calls"), target, ckpt
    )


def stream_caller_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions per caller (no gap over 30 minutes), kept up to date as calls arrive."""
    target, ckpt = _dirs(spark, "caller_sessions")
    return calls.caller_sessions_stream(spark, table_path(tables_dir, "call_log"), target, ckpt)


def stream_country_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sales and units per country from the sales stream, each sale once."""
    target, ckpt = _dirs(spark, "country_units")
    return deals.country_units(spark, table_path(tables_dir, "deals"), target, ckpt)


def stream_best_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live leader board: per country, the caller with the most units so far."""
    target, ckpt = _dirs(spark, "best_salesperson_board")
    return deals.best_salesperson_board(spark, table_path(tables_dir, "deals"), target, ckpt)


def stream_deals_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales stream landed in a table where every sale appears exactly once."""
    target, ckpt = _dirs(spark, "landed_sales")
    return deals.land_sales_once(spark, table_path(tables_dir, "deals"), target, ckpt)


def stream_employee_info_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal-data change feed applied as a stream to the personal data table."""
    target, ckpt = _dirs(spark, "employee_info_stream")
    return merge.employee_info_merge(
        spark, read_table(spark, tables_dir, "employee_info"), table_path(tables_dir, "employee_updates"), target, ckpt
    )
