"""Monthly results of departments against their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.calendar import month_start
from salesfloor.functions.text import canonical_area
from salesfloor.plans.deals import SALES_ONCE_CTE, sales_once


def department_targets_attainment(deals: DataFrame, calls: DataFrame, targets: DataFrame) -> DataFrame:
    """Sales and units per department and UTC month, beside the sum of its teams' targets.

    A caller belongs to the first of their recognised departments by name.  Sales of
    callers without one, and targets without one, are in the row without a
    department, which has no percentages.
    """
    departments = calls.groupBy(F.col("id").alias("_id")).agg(F.min(canonical_area("area")).alias("department"))
    # Sales are added up per caller and month before the join, so a hot caller has a dozen rows.
    per_caller = sales_once(deals, "caller_id", "sold_at", "quantity").groupBy("caller_id", month_start("sold_at").alias("month"))
    per_caller = per_caller.agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"))
    none = F.lit(None).cast("long")
    sold = per_caller.join(departments, F.col("caller_id") == F.col("_id"), "left")
    sold = sold.select("department", "month", "sales", "units", none.alias("target_sales"), none.alias("target_units"))
    planned = targets.select(
        canonical_area("department").alias("department"),
        F.trunc("month", "month").alias("month"),
        none.alias("sales"),
        none.alias("units"),
        "target_sales",
        "target_units",
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "units")]
    sums += [F.sum(c).alias(c) for c in ("target_sales", "target_units")]
    months = sold.union(planned).groupBy("department", "month").agg(*sums)

    def percentage(done: str, target: str):
        reached = F.try_divide(F.col(done) * 100, F.col(target)).cast("double")
        return F.when(F.col("department").isNotNull(), reached)

    return months.withColumns(
        {"sales_pct": percentage("sales", "target_sales"), "units_pct": percentage("units", "target_units")}
    )


def _department_sql(column: str) -> str:
    return (
        f"CASE lower(trim({column})) WHEN 'marketing' THEN 'Marketing' WHEN 'it' THEN 'IT' WHEN 'games' THEN 'Games' "
        "WHEN 'finance' THEN 'Finance' WHEN 'hr' THEN 'HR' END"
    )


# Reference SQL (DuckDB).
DEPARTMENT_TARGETS_ATTAINMENT_SQL = f"""
WITH {SALES_ONCE_CTE},
e AS (SELECT id, min({_department_sql('area')}) AS department FROM employee_calls GROUP BY id),
a AS (
  SELECT e.department, CAST(date_trunc('month', s.sold_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS sales, coalesce(sum(s.quantity), 0) AS units
  FROM s LEFT JOIN e ON s.caller_id = e.id GROUP BY ALL
), t AS (
  SELECT {_department_sql('department')} AS department, CAST(date_trunc('month', month) AS DATE) AS month,
         sum(target_sales) AS target_sales, sum(target_units) AS target_units
  FROM department_targets GROUP BY ALL
)
SELECT coalesce(a.department, t.department) AS department, coalesce(a.month, t.month) AS month,
       coalesce(sales, 0)::BIGINT AS sales, coalesce(units, 0)::BIGINT AS units,
       target_sales::BIGINT AS target_sales, target_units::BIGINT AS target_units,
       CASE WHEN a.department IS NOT NULL OR t.department IS NOT NULL
            THEN coalesce(sales, 0) * 100 / nullif(target_sales, 0)::DOUBLE END AS sales_pct,
       CASE WHEN a.department IS NOT NULL OR t.department IS NOT NULL
            THEN coalesce(units, 0) * 100 / nullif(target_units, 0)::DOUBLE END AS units_pct
FROM a FULL JOIN t ON a.department IS NOT DISTINCT FROM t.department AND a.month = t.month
"""
