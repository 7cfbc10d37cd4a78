"""Analyses of the two employee tables and the employee view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.address import postcode_region
from salesfloor.functions.rates import rounded_rate, success_rate, varies
from salesfloor.operators.quantiles import exact_quantiles


def employees_without_info(calls: DataFrame, info: DataFrame) -> DataFrame:
    """Employees with call statistics but no personal-data row."""
    per_id = calls.groupBy("id").agg(F.count(F.lit(1)).alias("call_rows"))
    known = info.select(F.col("id").alias("_info_id")).distinct()
    return per_id.join(known, per_id["id"] == known["_info_id"], "left_anti")


def _conflicts(df: DataFrame, source: str) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("distinct_rows") > 1).select(F.lit(source).alias("source"), "id", "rows", "distinct_rows")


def employee_id_conflicts(calls: DataFrame, info: DataFrame) -> DataFrame:
    """Ids held by more than one differing row of either employee table.

    Rows are first collapsed to distinct rows with their copy counts, then
    counted per id; both steps aggregate partially before their shuffle.
    """
    return _conflicts(calls, "employee_calls").unionByName(_conflicts(info, "employee_info"))


def postcode_region_counts(view: DataFrame) -> DataFrame:
    """Distinct employees per department and two-digit postcode region."""
    return view.groupBy("area", postcode_region("address").alias("region")).agg(
        F.count_distinct("id").alias("employees")
    )


def rate_histogram_per_department(calls: DataFrame) -> DataFrame:
    """Call-statistics rows per department and ten-point success-rate band."""
    band = (F.floor(success_rate("calls_successful", "calls_made") / F.lit(10)) * F.lit(10)).cast("int")
    return calls.groupBy("area", band.alias("band")).agg(F.count(F.lit(1)).alias("employees"))


def sales_amount_percentiles_per_department(view: DataFrame) -> DataFrame:
    """Exact quartiles of sales amounts per department, linearly interpolated."""
    return exact_quantiles(view, ["area"], "sales_amount", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "employees")


def sales_rate_regression(view: DataFrame) -> DataFrame:
    """Least-squares line of sales amount on success rate per department.

    Built from the regression aggregates, which keep running moments and need
    no second pass.  Slope and intercept are NULL with fewer than two points or
    a constant rate; r2 is NULL too when the sales amounts are constant.
    """
    v = view.withColumn("_rate", rounded_rate("calls_successful", "calls_made", 2))
    y, x = F.col("sales_amount"), F.col("_rate")
    agg = v.groupBy("area").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_ax"),
        F.regr_avgy(y, x).alias("_ay"),
        varies(x, y).alias("_x_varies"),
        varies(y, x).alias("_y_varies"),
    )
    slope = F.when(F.col("_x_varies"), F.try_divide(F.col("_sxy"), F.col("_sxx")))
    fit = F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy"))
    return agg.select(
        "area",
        "n",
        slope.alias("slope"),
        (F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        F.when(F.col("_x_varies") & F.col("_y_varies"), fit).alias("r2"),
    )


# Reference SQL (DuckDB).

EMPLOYEES_WITHOUT_INFO_SQL = """
SELECT id, count(*)::BIGINT AS call_rows FROM employee_calls
WHERE id NOT IN (SELECT id FROM employee_info WHERE id IS NOT NULL) GROUP BY id
"""

EMPLOYEE_ID_CONFLICTS_SQL = """
WITH c AS (
  SELECT id, count(*) AS copies FROM employee_calls GROUP BY id, area, calls_made, calls_successful
), i AS (
  SELECT id, count(*) AS copies FROM employee_info GROUP BY id, name, address, sales_amount
)
SELECT 'employee_calls' AS source, id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM c GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'employee_info' AS source, id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM i GROUP BY id HAVING count(*) > 1
"""

POSTCODE_REGION_COUNTS_SQL = """
WITH v AS (
  SELECT c.id, c.area, i.address FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
)
SELECT area,
       substr(NULLIF(regexp_extract(address, '(^|[^\\p{L}\\p{N}_])([0-9]{4} ?[A-Za-z]{2})($|[^\\p{L}\\p{N}_])', 2), ''), 1, 2) AS region,
       count(DISTINCT id)::BIGINT AS employees
FROM v GROUP BY ALL
"""

RATE_HISTOGRAM_PER_DEPARTMENT_SQL = """
SELECT area, CAST(floor(calls_successful::DOUBLE / NULLIF(calls_made, 0) * 100 / 10) * 10 AS INTEGER) AS band,
       count(*)::BIGINT AS employees
FROM employee_calls GROUP BY ALL
"""

SALES_AMOUNT_PERCENTILES_PER_DEPARTMENT_SQL = """
WITH v AS (
  SELECT c.area, i.sales_amount FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
)
SELECT area, count(sales_amount)::BIGINT AS employees,
       quantile_cont(sales_amount, 0.25) AS p25, quantile_cont(sales_amount, 0.5) AS p50,
       quantile_cont(sales_amount, 0.75) AS p75
FROM v WHERE sales_amount IS NOT NULL GROUP BY area
"""

SALES_RATE_REGRESSION_SQL = """
WITH v AS (
  SELECT c.area, i.sales_amount AS y,
         round(CAST(CAST(c.calls_successful::DOUBLE / NULLIF(c.calls_made, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS x
  FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
), g AS (
  SELECT area, regr_count(y, x)::BIGINT AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay
  FROM v GROUP BY area
)
SELECT area, n, sxy / NULLIF(sxx, 0) AS slope, ay - sxy / NULLIF(sxx, 0) * ax AS intercept,
       sxy * sxy / NULLIF(sxx * syy, 0) AS r2
FROM g
"""
