"""The eight team reports and their documented variants.

Each report takes the shared employee view (call statistics left-joined to
personal data, see ``operators.employees.employee_view``) and, where needed,
the sales feed and the call statistics.  Reports never collect, write or
change session settings; publishing is done by ``plans.batch``.

Ties are always broken on a last key that is unique within the group, so a
report gives the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.address import pattern_zipcode, positional_parts, positional_zipcode
from salesfloor.functions.rates import (
    exact_cents,
    exact_mean,
    money_text,
    percent_text,
    rounded_rate,
    safe_corr,
    success_rate,
)
from salesfloor.operators.ranking import best_per_group, top_n_per_group

def _employee_tie_break() -> list:
    """id, then the remaining view columns ascending with NULLs first."""
    return [
        F.asc("id"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("address"),
        F.asc_nulls_first("calls_made"),
        F.asc_nulls_first("calls_successful"),
    ]


def it_data(view: DataFrame, area: str = "IT", n: int = 100) -> DataFrame:
    """The ``n`` employees of one department with the highest sales amount.

    The department is matched exactly (case and spaces count).  Employees
    without personal data sort last.  Planned as a per-partition top-k and a
    final merge of ``n`` rows per partition, never a full sort.
    """
    return (
        view.where(F.col("area") == F.lit(area))
        .orderBy(F.desc_nulls_last("sales_amount"), *_employee_tie_break())
        .limit(n)
    )


def marketing_address_info(view: DataFrame, area: str = "Marketing", method: str = "position") -> DataFrame:
    """Addresses of one department with the postcode in its own column.

    ``method="position"`` takes the second of three comma-separated parts and
    otherwise the first; ``method="pattern"`` finds the leftmost postcode-shaped
    substring wherever it is.
    """
    if method == "position":
        zipcode = positional_zipcode("address")
    elif method == "pattern":
        zipcode = pattern_zipcode("address")
    else:
        raise ValueError(f"unknown postcode method {method!r}")
    return view.where(F.col("area") == F.lit(area)).select("address", zipcode.alias("zipcode"))


def department_breakdown(view: DataFrame) -> DataFrame:
    """Readable sales total and overall call success percentage per department.

    The total is summed as exact cents, rounded half up to cents and written
    as a whole number with thousands separators (``"3,000"``).  The percentage
    is a ratio of sums, rounded half up to 2 places (``"27.27%"``), NULL when
    no calls were made.
    """
    return view.groupBy("area").agg(
        money_text(F.round(F.sum(exact_cents("sales_amount")), 2)).alias("sales_amount"),
        percent_text(F.round(success_rate(F.sum("calls_successful"), F.sum("calls_made")), 2)).alias(
            "calls_successful_perc"
        ),
    )


def top_performers(
    view: DataFrame, n: int = 3, min_rate: float | None = None, amount_order: str = "text"
) -> DataFrame:
    """The ``n`` best performers per department.

    Ranked by success rate rounded to one place, then by sales amount, then by
    id and name.  ``amount_order="text"`` compares the formatted amounts as
    text, so ``"9,500"`` outranks ``"10,200"``, which is how the bonus report
    has always ranked; ``"numeric"`` compares the amounts as numbers.
    ``min_rate`` keeps only employees whose unrounded rate is strictly above it.
    """
    v = view
    if min_rate is not None:
        v = v.where(success_rate("calls_successful", "calls_made") > F.lit(min_rate))
    v = v.withColumn("_rate", rounded_rate("calls_successful", "calls_made", 1)).withColumn(
        "_amount", money_text("sales_amount")
    )
    if amount_order == "text":
        amount_key = F.desc_nulls_last("_amount")
    elif amount_order == "numeric":
        amount_key = F.desc_nulls_last("sales_amount")
    else:
        raise ValueError(f"unknown amount order {amount_order!r}")
    order = [F.desc_nulls_last("_rate"), amount_key, F.asc("id"), F.asc_nulls_first("name")]
    ranked = top_n_per_group(v, ["area"], order, n, "rank_")
    return ranked.select(
        "area",
        "name",
        F.col("_amount").alias("sales_amount"),
        "rank_",
        percent_text("_rate").alias("calls_successful_perc"),
    )


def top_products(deals: DataFrame, calls: DataFrame, country: str | None = "Netherlands", n: int = 3) -> DataFrame:
    """The ``n`` products with the most units per caller department.

    With ``country`` set, only sales to that country (matched exactly) count
    and the result has no country column; with ``country=None`` every country
    is ranked separately.  A sale counts once per call-statistics row of its
    caller; sales of unknown callers form the NULL department.  Units are
    summed per caller and product before the join, so the join sees one row
    per caller and product instead of one per sale.
    """
    keys = ["caller_id", "product_sold"] if country is not None else ["country", "caller_id", "product_sold"]
    sales = deals if country is None else deals.where(F.col("country") == F.lit(country))
    per_caller = sales.groupBy(*keys).agg(F.sum("quantity").alias("_units"))
    emp = calls.select(F.col("id").alias("_emp_id"), "area")
    joined = per_caller.join(emp, per_caller["caller_id"] == emp["_emp_id"], "left")
    group = ["area"] if country is not None else ["country", "area"]
    per_product = joined.groupBy(*group, "product_sold").agg(F.sum("_units").alias("prd_quantity"))
    ranked = top_n_per_group(
        per_product,
        group,
        [F.desc_nulls_last("prd_quantity"), F.asc_nulls_first("product_sold")],
        n,
        "prd_rank",
    )
    return ranked.select(*group, "product_sold", "prd_quantity", "prd_rank")


def best_salesperson(deals: DataFrame, view: DataFrame) -> DataFrame:
    """Per country, the caller who sold the most units, with name and department.

    Units are summed per (country, caller) with a partial aggregate, the winner
    is kept per country, and only then is the employee view consulted: it is
    first reduced to the winners' ids with a semi-join, so the lookup never
    shuffles the whole view.  An unknown winner has NULL id, name and area.
    """
    per_caller = deals.groupBy("country", "caller_id").agg(F.sum("quantity").alias("quantity"))
    winners = best_per_group(
        per_caller, ["country"], [F.desc_nulls_last("quantity"), F.asc_nulls_first("caller_id")]
    )
    people = view.select("id", "name", "area")
    people = people.join(winners.select("caller_id"), people["id"] == winners["caller_id"], "left_semi")
    out = winners.join(people, winners["caller_id"] == people["id"], "left")
    return out.select("country", "id", "name", "area", "quantity").orderBy(
        F.asc_nulls_first("country"), F.asc_nulls_first("id"), F.asc_nulls_first("name"), F.asc_nulls_first("area")
    )


def extra_insight_one(view: DataFrame) -> DataFrame:
    """Department KPIs: spread and mean of sales and of success rate, and their correlation.

    The rate is rounded to 2 places per employee; ``avg_rate`` is the
    unweighted mean of those rounded rates.  Money and rates are summed as
    exact decimals, so the rounded results do not depend on partitioning.
    """
    v = view.withColumn("_rate", rounded_rate("calls_successful", "calls_made", 2))
    return v.groupBy("area").agg(
        F.round(F.sum(exact_cents("sales_amount")), 2).cast("double").alias("Total_sales"),
        F.max("sales_amount").alias("max_sales"),
        F.min("sales_amount").alias("min_sales"),
        F.round(exact_mean(exact_cents("sales_amount")), 2).cast("double").alias("avg_sales"),
        F.max("_rate").alias("highest_calls_success_rate"),
        F.min("_rate").alias("least_calls_success_rate"),
        F.round(exact_mean(F.col("_rate").cast("decimal(20,2)")), 2).cast("double").alias("avg_rate"),
        F.round(safe_corr("sales_amount", "_rate"), 2).alias("correlation"),
    )


def extra_insight_two(view: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` weakest employees per department under two rankings, side by side.

    Both rankings are ascending with NULLs first: by (rate, sales) and by
    (sales, rate), each completed by id and name.  Row k pairs the k-th of the
    first ranking with the k-th of the second.  Each ranking is limited on its
    own branch, so only ``n`` rows per department reach the join.
    """
    v = view.withColumn("_rate", rounded_rate("calls_successful", "calls_made", 2))
    tail = [F.asc("id"), F.asc_nulls_first("name")]
    by_rate = top_n_per_group(
        v, ["area"], [F.asc_nulls_first("_rate"), F.asc_nulls_first("sales_amount"), *tail], n, "call_success_rank"
    ).select(
        "area",
        "call_success_rank",
        F.col("name").alias("name_by_csr"),
        F.col("sales_amount").alias("sales_amount_by_csr"),
        F.col("_rate").alias("calls_success_rate_by_csr"),
    )
    by_sales = top_n_per_group(
        v, ["area"], [F.asc_nulls_first("sales_amount"), F.asc_nulls_first("_rate"), *tail], n, "sales_amount_rank"
    ).select(
        F.col("area").alias("_area"),
        "sales_amount_rank",
        F.col("name").alias("name_by_sa"),
        F.col("sales_amount").alias("sales_amount_by_sa"),
        F.col("_rate").alias("calls_success_rate_by_sa"),
    )
    paired = by_rate.join(
        by_sales,
        by_rate["area"].eqNullSafe(by_sales["_area"]) & (by_rate["call_success_rank"] == by_sales["sales_amount_rank"]),
        "left",
    )
    return paired.drop("_area").orderBy(F.asc_nulls_first("area"), F.asc("call_success_rank"))


def top_sellers_per_department(view: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` employees with the highest sales amount in every department."""
    ranked = top_n_per_group(
        view, ["area"], [F.desc_nulls_last("sales_amount"), *_employee_tie_break()], n, "seller_rank"
    )
    return ranked.select(
        "id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount", "seller_rank"
    )


def address_components(info: DataFrame) -> DataFrame:
    """Every personal-data row with street, postcode and city by position."""
    parts = positional_parts("address")
    return info.select("id", "address", parts["street"].alias("street"), parts["zipcode"].alias("zipcode"),
                       parts["city"].alias("city"))


def mailing_list(view: DataFrame) -> DataFrame:
    """Distinct (area, name, address) with the postcode found by pattern."""
    return view.select("area", "name", "address").distinct().withColumn("zipcode", pattern_zipcode("address"))


# Reference SQL (DuckDB) stating what each report returns, over tables named
# like the inputs.  ``round`` on the text form of a double rounds half up on
# the shortest decimal form, as Spark's ``round`` does.

EMPLOYEE_VIEW_CTE = """
v AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful, i.name, i.address, i.sales_amount
  FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
)"""

RATE_1_SQL = "round(CAST(CAST(calls_successful::DOUBLE / NULLIF(calls_made, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE"
RATE_2_SQL = "round(CAST(CAST(calls_successful::DOUBLE / NULLIF(calls_made, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"
MONEY_SQL = "CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:,.0f}}', ({x})::DOUBLE) END"

IT_DATA_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}
SELECT * FROM v WHERE area = 'IT'
ORDER BY sales_amount DESC NULLS LAST, id ASC, name ASC NULLS FIRST, address ASC NULLS FIRST,
         calls_made ASC NULLS FIRST, calls_successful ASC NULLS FIRST
LIMIT 100
"""

POSITIONAL_ZIPCODE_SQL = """trim(CASE WHEN len(string_split(address, ',')) = 3 THEN string_split(address, ',')[2]
                 ELSE string_split(address, ',')[1] END)"""

PATTERN_ZIPCODE_SQL = (
    "NULLIF(regexp_extract(address, '(^|[^\\p{L}\\p{N}_])([0-9]{4} ?[A-Za-z]{2})($|[^\\p{L}\\p{N}_])', 2), '')"
)

MARKETING_ADDRESS_INFO_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}
SELECT address, {POSITIONAL_ZIPCODE_SQL} AS zipcode FROM v WHERE area = 'Marketing'
"""

MARKETING_POSTCODE_REGEX_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}
SELECT address, {PATTERN_ZIPCODE_SQL} AS zipcode FROM v WHERE area = 'Marketing'
"""

DEPARTMENT_BREAKDOWN_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}, g AS (
  SELECT area, round(sum(sales_amount::DECIMAL(18,2)), 2) AS total,
         round(CAST(CAST(sum(calls_successful)::DOUBLE / NULLIF(sum(calls_made), 0) * 100 AS VARCHAR)
                    AS DECIMAL(38,18)), 2)::DOUBLE AS perc
  FROM v GROUP BY area
)
SELECT area, {MONEY_SQL.format(x="total")} AS sales_amount, CAST(perc AS VARCHAR) || '%' AS calls_successful_perc
FROM g
"""


def _top_performers_sql(amount_key: str, where: str = "TRUE") -> str:
    return f"""
WITH {EMPLOYEE_VIEW_CTE}, r AS (
  SELECT area, name, id, sales_amount, {RATE_1_SQL} AS rate, {MONEY_SQL.format(x="sales_amount")} AS amount
  FROM v WHERE {where}
), n AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY rate DESC NULLS LAST, {amount_key} DESC NULLS LAST,
                                                         id ASC, name ASC NULLS FIRST) AS k
  FROM r
)
SELECT area, name, amount AS sales_amount, CAST(k AS INTEGER) AS rank_,
       CAST(rate AS VARCHAR) || '%' AS calls_successful_perc
FROM n WHERE k <= 3
"""


TOP_3_SQL = _top_performers_sql("amount")
TOP_3_NUMERIC_ORDER_SQL = _top_performers_sql("sales_amount")
TOP_3_ABOVE_THRESHOLD_SQL = _top_performers_sql(
    "sales_amount", "calls_successful::DOUBLE / NULLIF(calls_made, 0) * 100 > 75"
)


def _top_products_sql(per_country: bool) -> str:
    country = "d.country, " if per_country else ""
    where = "TRUE" if per_country else "d.country = 'Netherlands'"
    part = "country, area" if per_country else "area"
    return f"""
WITH j AS (
  SELECT {country}c.area, d.product_sold, d.quantity
  FROM deals d LEFT JOIN employee_calls c ON d.caller_id = c.id WHERE {where}
), g AS (
  SELECT {part}, product_sold, sum(quantity)::BIGINT AS prd_quantity FROM j GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY prd_quantity DESC NULLS LAST,
                                                        product_sold ASC NULLS FIRST) AS k
  FROM g
)
SELECT {part}, product_sold, prd_quantity, CAST(k AS INTEGER) AS prd_rank FROM n WHERE k <= 3
"""


TOP_3_MOST_SOLD_PER_DEPARTMENT_NETHERLANDS_SQL = _top_products_sql(False)
TOP_3_PRODUCTS_PER_COUNTRY_DEPARTMENT_SQL = _top_products_sql(True)

BEST_SALESPERSON_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}, g AS (
  SELECT country, caller_id, sum(quantity)::BIGINT AS quantity FROM deals GROUP BY country, caller_id
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY quantity DESC NULLS LAST,
                                                         caller_id ASC NULLS FIRST) AS k
    FROM g) WHERE k = 1
)
SELECT w.country, v.id, v.name, v.area, w.quantity FROM w LEFT JOIN v ON w.caller_id = v.id
ORDER BY w.country ASC NULLS FIRST, v.id ASC NULLS FIRST, v.name ASC NULLS FIRST, v.area ASC NULLS FIRST
"""

# Means of cents rounded half up (away from zero) in integer arithmetic.
_HALF_UP_MEAN = "CASE WHEN count({x}) = 0 THEN NULL ELSE sign(sum({c})) * ((2 * abs(sum({c})) + count({x})) // (2 * count({x}))) / 100.0 END"

EXTRA_INSIGHT_ONE_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}, r AS (
  SELECT *, {RATE_2_SQL} AS rate,
         CAST(sales_amount::DECIMAL(18,2) * 100 AS BIGINT) AS sales_cents
  FROM v
), r2 AS (SELECT *, CAST(rate::DECIMAL(20,2) * 100 AS BIGINT) AS rate_cents FROM r),
g AS (
  SELECT area,
         round(sum(sales_amount::DECIMAL(18,2)), 2)::DOUBLE AS Total_sales,
         max(sales_amount) AS max_sales, min(sales_amount) AS min_sales,
         ({_HALF_UP_MEAN.format(x="sales_amount", c="sales_cents")})::DOUBLE AS avg_sales,
         max(rate) AS highest_calls_success_rate, min(rate) AS least_calls_success_rate,
         ({_HALF_UP_MEAN.format(x="rate", c="rate_cents")})::DOUBLE AS avg_rate,
         corr(sales_amount, rate) AS c
  FROM r2 GROUP BY area
)
SELECT area, Total_sales, max_sales, min_sales, avg_sales, highest_calls_success_rate,
       least_calls_success_rate, avg_rate,
       CASE WHEN c IS NULL OR isnan(c) THEN NULL ELSE round(c, 2) + 0.0 END AS correlation
FROM g
"""

EXTRA_INSIGHT_TWO_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}, r AS (SELECT *, {RATE_2_SQL} AS rate FROM v),
a AS (
  SELECT * FROM (
    SELECT area, name, sales_amount, rate,
           row_number() OVER (PARTITION BY area ORDER BY rate ASC NULLS FIRST, sales_amount ASC NULLS FIRST,
                                                      id ASC, name ASC NULLS FIRST) AS k
    FROM r) WHERE k <= 5
), b AS (
  SELECT * FROM (
    SELECT area, name, sales_amount, rate,
           row_number() OVER (PARTITION BY area ORDER BY sales_amount ASC NULLS FIRST, rate ASC NULLS FIRST,
                                                      id ASC, name ASC NULLS FIRST) AS k
    FROM r) WHERE k <= 5
)
SELECT a.area, CAST(a.k AS INTEGER) AS call_success_rank, a.name AS name_by_csr,
       a.sales_amount AS sales_amount_by_csr, a.rate AS calls_success_rate_by_csr,
       CAST(b.k AS INTEGER) AS sales_amount_rank, b.name AS name_by_sa, b.sales_amount AS sales_amount_by_sa,
       b.rate AS calls_success_rate_by_sa
FROM a LEFT JOIN b ON a.area IS NOT DISTINCT FROM b.area AND a.k = b.k
ORDER BY a.area ASC NULLS FIRST, a.k
"""

TOP_SELLERS_PER_DEPARTMENT_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}, n AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY sales_amount DESC NULLS LAST, id ASC,
            name ASC NULLS FIRST, address ASC NULLS FIRST, calls_made ASC NULLS FIRST,
            calls_successful ASC NULLS FIRST) AS k
  FROM v
)
SELECT id, area, calls_made, calls_successful, name, address, sales_amount, CAST(k AS INTEGER) AS seller_rank
FROM n WHERE k <= 100
"""

ADDRESS_COMPONENTS_SQL = """
SELECT id, address,
       trim(CASE WHEN len(string_split(address, ',')) = 3 THEN string_split(address, ',')[1] END) AS street,
       trim(CASE WHEN len(string_split(address, ',')) = 3 THEN string_split(address, ',')[2]
                 ELSE string_split(address, ',')[1] END) AS zipcode,
       trim(CASE WHEN len(string_split(address, ',')) = 3 THEN string_split(address, ',')[3]
                 ELSE string_split(address, ',')[2] END) AS city
FROM employee_info
"""

EMPLOYEE_VIEW_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}
SELECT * FROM v
"""

MAILING_LIST_ALL_DEPARTMENTS_SQL = f"""
WITH {EMPLOYEE_VIEW_CTE}
SELECT DISTINCT area, name, address, {PATTERN_ZIPCODE_SQL} AS zipcode FROM v
"""
