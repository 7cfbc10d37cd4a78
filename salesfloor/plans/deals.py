"""Analyses of the sales feed.

The feed replays sales: rows with equal ``id`` are copies.  Every analysis
that counts a sale once first keeps one row per id (a partial aggregate, a
shuffle on ``id`` and a final aggregate, so copies collapse on the map side),
then aggregates per caller or product with another partial aggregate.  Joins
to the employee tables happen after that aggregation, on one row per caller,
so a caller holding a third of all sales costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.functions.calendar import month_start
from salesfloor.operators.dedup import once_per_key
from salesfloor.operators.employees import with_caller_department
from salesfloor.operators.ranking import best_per_group, top_n_per_group
from salesfloor.session import written


def sales_once(deals: DataFrame, *cols: str) -> DataFrame:
    """One row per sale id with the given columns (all columns when none are given)."""
    return once_per_key(deals, ["id"], list(cols) if cols else None)


def deals_with_department(deals: DataFrame, view: DataFrame) -> DataFrame:
    """Every sale with the department and name of its caller.

    A sale appears once per employee-view row of its caller, and once with
    NULL area and name for a missing or unknown caller.  Replayed rows are
    kept.  The employees are written first: with a large view Spark shuffles
    both sides on the caller id, and then splits a hot caller's sales across
    several tasks.
    """
    people = written(view.select(F.col("id").alias("_emp_id"), "area", "name"), "callers")
    out = deals.join(people, deals["caller_id"] == people["_emp_id"], "left")
    return out.select(*deals.columns, "area", "name")


def units_per_department_country(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Sales and units per caller department and country, each sale once."""
    per_caller = sales_once(deals, "caller_id", "country", "quantity").groupBy("caller_id", "country").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("quantity").alias("units")
    )
    enriched = with_caller_department(per_caller, calls)
    return enriched.groupBy("area", "country").agg(
        F.sum("deals").cast("long").alias("deals"), F.sum("units").cast("long").alias("units")
    )


def best_salesperson_per_department(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Per department, the caller with the most units, each sale once."""
    per_caller = (
        sales_once(deals, "caller_id", "quantity")
        .where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("deals"))
    )
    enriched = with_caller_department(per_caller, calls)
    best = best_per_group(enriched, ["area"], [F.desc_nulls_last("units"), F.asc("caller_id")])
    return best.select("area", "caller_id", "units", "deals")


def caller_activity(deals: DataFrame) -> DataFrame:
    """Per caller: sales, units, distinct products and countries, first and last sale."""
    return sales_once(deals, "caller_id", "quantity", "product_sold", "country", "sold_at").groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("product_sold").alias("products"),
        F.count_distinct("country").alias("countries"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )


def top_companies_per_country(deals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies buying the most units in each country."""
    per_company = (
        sales_once(deals, "country", "company", "quantity")
        .where(F.col("company").isNotNull())
        .groupBy("country", "company")
        .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("deals"))
    )
    ranked = top_n_per_group(
        per_company, ["country"], [F.desc_nulls_last("units"), F.asc("company")], n, "company_rank"
    )
    return ranked.select("country", "company", "units", "deals", "company_rank")


def repeat_companies(deals: DataFrame) -> DataFrame:
    """Companies served by at least two callers, with callers, sales and units."""
    per_company = (
        sales_once(deals, "company", "caller_id", "quantity")
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count_distinct("caller_id").alias("callers"),
            F.count(F.lit(1)).alias("deals"),
            F.sum("quantity").cast("long").alias("units"),
        )
    )
    return per_company.where(F.col("callers") >= 2)


def monthly_units_per_product(deals: DataFrame) -> DataFrame:
    """Sales and units per UTC calendar month and product."""
    return (
        sales_once(deals, "sold_at", "product_sold", "quantity")
        .groupBy(month_start("sold_at").alias("month"), "product_sold")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("quantity").cast("long").alias("units"))
    )


def recipient_age_bands(deals: DataFrame) -> DataFrame:
    """Sales, units and mean order size per country and ten-year age band."""
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    return (
        sales_once(deals, "country", "age", "quantity")
        .groupBy("country", band.alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.sum("quantity").cast("long").alias("units"),
            F.avg("quantity").alias("avg_quantity"),
        )
    )


def product_share_per_department(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Each product's share of the units sold by each caller department.

    Department totals are a grouped sum over the already aggregated
    (department, product) table, joined back on the department; the totals
    table has one row per department.
    """
    per_caller = sales_once(deals, "caller_id", "product_sold", "quantity").groupBy("caller_id", "product_sold").agg(
        F.sum("quantity").alias("_u")
    )
    enriched = with_caller_department(per_caller, calls)
    per_product = enriched.groupBy("area", "product_sold").agg(F.sum("_u").cast("long").alias("units"))
    totals = per_product.groupBy(F.col("area").alias("_area")).agg(F.sum("units").alias("_total"))
    joined = per_product.join(totals, per_product["area"].eqNullSafe(totals["_area"]), "left")
    return joined.select(
        "area",
        "product_sold",
        "units",
        F.try_divide(F.col("units") * F.lit(100), F.col("_total")).cast("double").alias("share_pct"),
    )


def returns_per_product(deals: DataFrame) -> DataFrame:
    """Returned units per product beside the units sold."""
    q = F.col("quantity")
    return (
        sales_once(deals, "product_sold", "quantity")
        .where(q.isNotNull())
        .groupBy("product_sold")
        .agg(
            F.sum(F.when(q > 0, q).otherwise(F.lit(0))).cast("long").alias("sold_units"),
            F.count_if(q < 0).alias("return_deals"),
            (-F.sum(F.when(q < 0, q).otherwise(F.lit(0)))).cast("long").alias("returned_units"),
        )
        .withColumn(
            "return_pct", F.try_divide(F.col("returned_units") * F.lit(100), F.col("sold_units")).cast("double")
        )
    )


def unknown_callers(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Sales per caller id that is missing or unknown to the call statistics.

    Sales are aggregated per caller first; the anti-join then compares one row
    per caller with the distinct employee ids.
    """
    per_caller = sales_once(deals, "caller_id", "quantity", "sold_at").groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("quantity").cast("long").alias("units"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    known = calls.select(F.col("id").alias("_known_id")).distinct()
    return per_caller.join(known, per_caller["caller_id"] == known["_known_id"], "left_anti")


# Reference SQL (DuckDB) for the sales analyses.

SALES_ONCE_CTE = "s AS (SELECT DISTINCT ON (id) * FROM deals)"
DEPARTMENTS_CTE = "dept AS (SELECT id, min(area) AS area FROM employee_calls GROUP BY id)"

DEALS_WITH_DEPARTMENT_SQL = """
WITH v AS (
  SELECT c.id, c.area, i.name FROM employee_calls c LEFT JOIN employee_info i ON c.id = i.id
)
SELECT d.*, v.area, v.name FROM deals d LEFT JOIN v ON d.caller_id = v.id
"""

UNITS_PER_DEPARTMENT_COUNTRY_SQL = f"""
WITH {SALES_ONCE_CTE}, {DEPARTMENTS_CTE}
SELECT dept.area, s.country, count(*)::BIGINT AS deals, sum(s.quantity)::BIGINT AS units
FROM s LEFT JOIN dept ON s.caller_id = dept.id GROUP BY dept.area, s.country
"""

BEST_SALESPERSON_PER_DEPARTMENT_SQL = f"""
WITH {SALES_ONCE_CTE}, {DEPARTMENTS_CTE},
p AS (
  SELECT caller_id, sum(quantity)::BIGINT AS units, count(*)::BIGINT AS deals
  FROM s WHERE caller_id IS NOT NULL GROUP BY caller_id
), r AS (
  SELECT dept.area, p.*, row_number() OVER (PARTITION BY dept.area ORDER BY p.units DESC NULLS LAST,
                                                                     p.caller_id ASC) AS k
  FROM p LEFT JOIN dept ON p.caller_id = dept.id
)
SELECT area, caller_id, units, deals FROM r WHERE k = 1
"""

CALLER_ACTIVITY_SQL = f"""
WITH {SALES_ONCE_CTE}
SELECT caller_id, count(*)::BIGINT AS deals, sum(quantity)::BIGINT AS units,
       count(DISTINCT product_sold)::BIGINT AS products, count(DISTINCT country)::BIGINT AS countries,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM s GROUP BY caller_id
"""

TOP_COMPANIES_PER_COUNTRY_SQL = f"""
WITH {SALES_ONCE_CTE},
g AS (
  SELECT country, company, sum(quantity)::BIGINT AS units, count(*)::BIGINT AS deals
  FROM s WHERE company IS NOT NULL GROUP BY country, company
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY units DESC NULLS LAST, company ASC) AS k FROM g
)
SELECT country, company, units, deals, CAST(k AS INTEGER) AS company_rank FROM r WHERE k <= 10
"""

REPEAT_COMPANIES_SQL = f"""
WITH {SALES_ONCE_CTE}
SELECT company, count(DISTINCT caller_id)::BIGINT AS callers, count(*)::BIGINT AS deals,
       sum(quantity)::BIGINT AS units
FROM s WHERE company IS NOT NULL GROUP BY company HAVING count(DISTINCT caller_id) >= 2
"""

MONTHLY_UNITS_PER_PRODUCT_SQL = f"""
WITH {SALES_ONCE_CTE}
SELECT CAST(date_trunc('month', sold_at AT TIME ZONE 'UTC') AS DATE) AS month, product_sold,
       count(*)::BIGINT AS deals, sum(quantity)::BIGINT AS units
FROM s GROUP BY ALL
"""

RECIPIENT_AGE_BANDS_SQL = f"""
WITH {SALES_ONCE_CTE}
SELECT country, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*)::BIGINT AS deals,
       sum(quantity)::BIGINT AS units, avg(quantity) AS avg_quantity
FROM s GROUP BY ALL
"""

PRODUCT_SHARE_PER_DEPARTMENT_SQL = f"""
WITH {SALES_ONCE_CTE}, {DEPARTMENTS_CTE},
g AS (
  SELECT dept.area, s.product_sold, sum(s.quantity)::BIGINT AS units
  FROM s LEFT JOIN dept ON s.caller_id = dept.id GROUP BY ALL
)
SELECT area, product_sold, units,
       units * 100 / NULLIF(sum(units) OVER (PARTITION BY area), 0)::DOUBLE AS share_pct
FROM g
"""

RETURNS_PER_PRODUCT_SQL = f"""
WITH {SALES_ONCE_CTE},
g AS (
  SELECT product_sold,
         sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END)::BIGINT AS sold_units,
         count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_deals,
         (-sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END))::BIGINT AS returned_units
  FROM s WHERE quantity IS NOT NULL GROUP BY product_sold
)
SELECT *, returned_units * 100 / NULLIF(sold_units, 0)::DOUBLE AS return_pct FROM g
"""

UNKNOWN_CALLERS_SQL = f"""
WITH {SALES_ONCE_CTE}
SELECT caller_id, count(*)::BIGINT AS deals, sum(quantity)::BIGINT AS units,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM s WHERE caller_id IS NULL OR caller_id NOT IN (SELECT id FROM employee_calls)
GROUP BY caller_id
"""


def company_caller_components(deals: DataFrame) -> DataFrame:
    """Groups of callers linked, directly or through others, by shared customer companies."""
    from salesfloor.operators.components import bipartite_components

    callers = deals.where(F.col("caller_id").isNotNull())
    nodes = callers.select(F.col("caller_id").alias("node"))
    edges = callers.where(F.col("company").isNotNull()).select(
        F.col("caller_id").alias("node"), F.col("company").alias("group")
    )
    comps = bipartite_components(nodes, edges)
    return comps.select(F.col("node").alias("caller_id"), "component_id", "component_size")


def caller_conversion_funnel(log: DataFrame, deals: DataFrame) -> DataFrame:
    """Per caller and UTC month: calls, connected calls, sale outcomes, sales and units.

    Relates calling effort (from the call log) to what was sold (from the
    sales feed).  Each side is counted once per id and aggregated per
    (caller, month) on its own, with partial aggregates, before the two small
    results are joined; a caller and month present on one side only gets
    zeros on the other.  ``units_per_sale_call`` is units divided by calls
    that ended in a sale, NULL without such calls.
    """
    from salesfloor.functions.calendar import month_start as _month
    from salesfloor.functions.text import is_sale
    from salesfloor.operators.dedup import once_per_key as _once

    calls = (
        _once(log, ["call_id"], ["caller_id", "started_at", "duration_s", "outcome"])
        .groupBy("caller_id", _month("started_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("duration_s") > 0).alias("connected"),
            F.count_if(is_sale("outcome")).alias("sale_calls"),
        )
    )
    sold = (
        sales_once(deals, "caller_id", "sold_at", "quantity")
        .groupBy("caller_id", _month("sold_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("quantity").cast("long").alias("units"))
    )
    both = calls.join(
        sold,
        calls["caller_id"].eqNullSafe(sold["caller_id"]) & (calls["month"] == sold["month"]),
        "full_outer",
    )
    out = both.select(
        F.coalesce(calls["caller_id"], sold["caller_id"]).alias("caller_id"),
        F.coalesce(calls["month"], sold["month"]).alias("month"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.col("connected"), F.lit(0)).cast("long").alias("connected"),
        F.coalesce(F.col("sale_calls"), F.lit(0)).cast("long").alias("sale_calls"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("long").alias("deals"),
        F.col("units"),
    )
    return out.withColumn("units_per_sale_call", F.try_divide(F.col("units"), F.col("sale_calls")).cast("double"))


def department_monthly_trend(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Per caller department and UTC month: sales, units and the change in units from the month before.

    Sales are counted once per id and summed per (caller, month) before the
    department lookup; the month-over-month change is a window over the
    small (department, month) table.  ``units_change`` is NULL where the
    department has no sales in the month before or either month's units are NULL.
    """
    per_caller = sales_once(deals, "caller_id", "sold_at", "quantity").groupBy(
        "caller_id", month_start("sold_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("_d"), F.sum("quantity").alias("_u"))
    enriched = with_caller_department(per_caller, calls)
    monthly = enriched.groupBy("area", "month").agg(
        F.sum("_d").cast("long").alias("deals"), F.sum("_u").cast("long").alias("units")
    )
    by_month = Window.partitionBy("area").orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months("month", -1)
    change = F.when(adjacent, F.col("units") - F.lag("units").over(by_month))
    return monthly.withColumn("units_change", change.cast("long"))


CALLER_CONVERSION_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT ON (call_id) * FROM call_log),
c AS (
  SELECT caller_id, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS calls, count(*) FILTER (WHERE duration_s > 0) AS connected,
         count(*) FILTER (WHERE coalesce(lower(trim(outcome)) = 'sale', false)) AS sale_calls
  FROM l GROUP BY ALL
), s AS (
  SELECT caller_id, CAST(date_trunc('month', sold_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS deals, sum(quantity) AS units
  FROM (SELECT DISTINCT ON (id) * FROM deals) GROUP BY ALL
)
SELECT coalesce(c.caller_id, s.caller_id) AS caller_id, coalesce(c.month, s.month) AS month,
       coalesce(c.calls, 0)::BIGINT AS calls, coalesce(c.connected, 0)::BIGINT AS connected,
       coalesce(c.sale_calls, 0)::BIGINT AS sale_calls, coalesce(s.deals, 0)::BIGINT AS deals,
       s.units::BIGINT AS units,
       s.units / NULLIF(coalesce(c.sale_calls, 0), 0)::DOUBLE AS units_per_sale_call
FROM c FULL OUTER JOIN s ON c.caller_id IS NOT DISTINCT FROM s.caller_id AND c.month = s.month
"""

DEPARTMENT_MONTHLY_TREND_SQL = f"""
WITH {SALES_ONCE_CTE}, {DEPARTMENTS_CTE},
m AS (
  SELECT dept.area, CAST(date_trunc('month', s.sold_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*)::BIGINT AS deals, sum(s.quantity)::BIGINT AS units
  FROM s LEFT JOIN dept ON s.caller_id = dept.id GROUP BY ALL
)
SELECT area, month, deals, units,
       CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN units - lag(units) OVER w END::BIGINT AS units_change
FROM m WINDOW w AS (PARTITION BY area ORDER BY month)
"""
