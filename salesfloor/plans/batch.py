"""The batch report job: load the three inputs, compute and publish eight reports.

Publishing is all or nothing.  The shared employee view is written once to
the checkpoint folder and read back by the reports, which both avoids seven
recomputations of the join and cuts lineage, so a lost executor costs a
re-read of that table rather than a recomputation from the sources.  Each
report is then written completely as one CSV file in a staging folder.
Only when all eight are staged are they renamed onto
``<output>/<name>/<name>.csv``, each rename replacing the earlier file in one
step.  A job that fails or is stopped before that point leaves every earlier
report as it was, and a rerun with the same inputs simply starts over: it
needs no clean-up, and it never publishes a partial file.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesfloor.operators.employees import employee_view
from salesfloor.plans import reports
from salesfloor.schemas import DEALS, EMPLOYEE_CALLS, EMPLOYEE_INFO, conform
from salesfloor.session import work_dir
from salesfloor.sources import files
from salesfloor.sources.csv import publish_file, read_csv, stage_single_csv

REPORT_NAMES = [
    "it_data",
    "marketing_address_info",
    "department_breakdown",
    "top_3",
    "top_3_most_sold_per_department_netherlands",
    "best_salesperson",
    "extra_insight_one",
    "extra_insight_two",
]


def read_input(spark: SparkSession, path: str, schema, fmt: str = "csv", line_breaks: bool = True) -> DataFrame:
    """Read one input with its declared schema, from CSV or Parquet.

    CSV files without line breaks inside fields are read in parallel once
    ``line_breaks`` is off.
    """
    if fmt == "csv":
        return read_csv(spark, path, schema, line_breaks)
    if fmt == "parquet":
        return conform(spark.read.schema(schema).parquet(path), schema)
    raise ValueError(f"unknown input format {fmt!r}")


def report_plans(calls: DataFrame, info: DataFrame, sales: DataFrame, view: DataFrame) -> dict[str, tuple[DataFrame, list[Column]]]:
    """The eight reports with default parameters, each with its file order."""
    return {
        "it_data": (
            reports.it_data(view),
            [F.desc_nulls_last("sales_amount"), F.asc("id"), F.asc_nulls_first("name"),
             F.asc_nulls_first("address"), F.asc_nulls_first("calls_made"), F.asc_nulls_first("calls_successful")],
        ),
        "marketing_address_info": (reports.marketing_address_info(view), []),
        "department_breakdown": (reports.department_breakdown(view), []),
        "top_3": (reports.top_performers(view), []),
        "top_3_most_sold_per_department_netherlands": (reports.top_products(sales, calls), []),
        "best_salesperson": (
            reports.best_salesperson(sales, view),
            [F.asc_nulls_first(c) for c in ("country", "id", "name", "area")],
        ),
        "extra_insight_one": (reports.extra_insight_one(view), []),
        "extra_insight_two": (
            reports.extra_insight_two(view),
            [F.asc_nulls_first("area"), F.asc("call_success_rank")],
        ),
    }


def publish_reports(
    spark: SparkSession,
    plans: dict[str, tuple[DataFrame, Sequence[Column]]],
    output_folder: str,
    parallel_jobs: int = 4,
) -> list[tuple[str, int]]:
    """Stage every report as one CSV file, then publish them all.

    The reports are independent, so up to ``parallel_jobs`` of them are staged
    at once as concurrent Spark jobs; small reports then share the cluster
    instead of queueing.  Returns the number of data rows of each published
    file, counted while it is written.  If any report fails,
    nothing is published and the staged files are removed.
    """

    def stage(item: tuple[str, tuple[DataFrame, Sequence[Column]]]) -> tuple[str, str, int]:
        name, (df, order) = item
        written = Observation()
        path = stage_single_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), order)
        return name, path, written.get["rows"]

    staged: dict[str, str] = {}
    counts: dict[str, int] = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = [pool.submit(stage, item) for item in plans.items()]
        for future in futures:
            try:
                name, path, rows = future.result()
                staged[name], counts[name] = path, rows
            except BaseException as error:
                errors.append(error)
    if errors:
        for path in staged.values():
            files.remove_own(spark, path.rsplit("/", 1)[0])
        raise errors[0]
    for name in plans:
        publish_file(spark, staged[name], f"{output_folder.rstrip('/')}/{name}", f"{name}.csv")
    return [(name, counts[name]) for name in plans]


def run_all_reports(
    spark: SparkSession,
    calls_path: str,
    info_path: str,
    sales_path: str,
    output_folder: str,
    input_format: str = "csv",
    line_breaks: bool = True,
) -> DataFrame:
    """Load the three inputs, publish the eight reports, list their row counts.

    Turn ``line_breaks`` off for large CSV inputs whose fields hold none.
    """
    calls = read_input(spark, calls_path, EMPLOYEE_CALLS, input_format, line_breaks)
    info = read_input(spark, info_path, EMPLOYEE_INFO, input_format, line_breaks)
    sales = read_input(spark, sales_path, DEALS, input_format, line_breaks)
    return run_reports(calls, info, sales, output_folder)


def run_reports(calls: DataFrame, info: DataFrame, sales: DataFrame, output_folder: str) -> DataFrame:
    """Publish the eight reports of the three tables and list their row counts."""
    spark = calls.sparkSession
    view_dir = work_dir(spark, "employee_view")
    employee_view(calls, info).write.mode("errorifexists").parquet(view_dir)
    try:
        view = spark.read.parquet(view_dir)
        counts = publish_reports(spark, report_plans(calls, info, sales, view), output_folder)
    finally:
        files.remove_own(spark, view_dir)
    return spark.createDataFrame(counts, "report string, row_count long")


def publish_report(df: DataFrame, output_folder: str, name: str, order: Sequence[Column] = ()) -> str:
    """Publish one report as ``<output>/<name>/<name>.csv``, replacing the earlier file."""
    staged = stage_single_csv(df, order)
    return publish_file(df.sparkSession, staged, f"{output_folder.rstrip('/')}/{name}", f"{name}.csv")


# Reference SQL (DuckDB): the row count of each published report.
_REPORT_SQL = {
    "it_data": reports.IT_DATA_SQL,
    "marketing_address_info": reports.MARKETING_ADDRESS_INFO_SQL,
    "department_breakdown": reports.DEPARTMENT_BREAKDOWN_SQL,
    "top_3": reports.TOP_3_SQL,
    "top_3_most_sold_per_department_netherlands": reports.TOP_3_MOST_SOLD_PER_DEPARTMENT_NETHERLANDS_SQL,
    "best_salesperson": reports.BEST_SALESPERSON_SQL,
    "extra_insight_one": reports.EXTRA_INSIGHT_ONE_SQL,
    "extra_insight_two": reports.EXTRA_INSIGHT_TWO_SQL,
}

REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count FROM ({sql})" for name, sql in _REPORT_SQL.items()
)
