"""Spark SQL over the input tables registered as temporary views.

For analysts who write reports as SQL: the five inputs are registered under
their names, with their declared schemas, and the statement runs through the
same optimizer as the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesfloor.schemas import SCHEMAS
from salesfloor.sources import files
from salesfloor.sources.tables import read_table, table_path


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every input table present in the folder as a temporary view."""
    names = []
    for name in SCHEMAS:
        if files.exists(spark, table_path(tables_dir, name)):
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, tables_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the folder's tables."""
    register_tables(spark, tables_dir)
    return spark.sql(statement)


# The department breakdown written in Spark SQL, with CTEs, over the views.
DEPARTMENT_BREAKDOWN_SPARK_SQL = """
WITH employee_view AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful, i.name, i.address, i.sales_amount
  FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
)
SELECT area,
       format_number(round(sum(CAST(sales_amount AS DECIMAL(18,2))), 2), 0) AS sales_amount,
       concat(CAST(round(try_divide(sum(calls_successful), sum(calls_made)) * 100, 2) AS STRING), '%')
         AS calls_successful_perc
FROM employee_view
GROUP BY area
"""
