"""The sales data mart: one fact table and its dimensions, replaced together.

Values that differ only in case or outer spaces are one member of a dimension.  A
member's key is that common form, so facts get their keys without a join, and its
name is the spelling that most rows of the input have.

A mart is a folder with one folder for each build.  A build counts once all its
tables are complete, so readers see the tables of one build, never a mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.functions.calendar import utc_date
from salesfloor.operators.dedup import once_per_key
from salesfloor.sources import files, versioned

#: Other names of members, in their common form.
SYNONYMS = {"country": {"nederland": "netherlands"}}


def member_key(column: str) -> Column:
    """The common form of a dimension's value: no outer spaces, lower case, no synonym."""
    key = F.lower(F.trim(column))
    for other, name in SYNONYMS.get(column, {}).items():
        key = F.when(key == other, name).otherwise(key)
    return key


def dimension(rows: DataFrame, column: str) -> DataFrame:
    """The members of a dimension: ``key`` and ``name``, the most frequent spelling.

    Of equally frequent spellings the smallest is taken.
    """
    spelled = rows.where(F.col(column).isNotNull()).groupBy(member_key(column).alias("key"), F.trim(column).alias("name"))
    order = F.struct((-F.col("n")).alias("n"), "name")
    return spelled.agg(F.count("*").alias("n")).groupBy("key").agg(F.min(order).alias("best")).select("key", "best.name")


def sales_facts(deals: DataFrame) -> DataFrame:
    """One row for each sale with a caller, a product, a country and a quantity."""
    complete = F.col("quantity") != 0
    for column in ("caller_id", "product_sold", "country"):
        complete &= F.col(column).isNotNull()
    keys = [member_key(c).alias(f"{n}_key") for c, n in (("company", "company"), ("country", "country"), ("product_sold", "product"))]
    sales = deals.where(complete).select("id", utc_date("sold_at").alias("date_key"), F.col("caller_id").alias("employee_key"), *keys, "quantity")
    return once_per_key(sales, ["id"])


def employees(calls: DataFrame, info: DataFrame, deals: DataFrame) -> DataFrame:
    """Everyone in either employee table or in the sales, with name and department.

    Of several departments or names the smallest is taken.
    """
    areas = calls.select(F.col("id").alias("key"), member_key("area").alias("area")).distinct()
    areas = areas.join(dimension(calls, "area").withColumnRenamed("key", "area"), "area", "left")
    none = F.lit(None).cast("string")
    people = areas.select("key", F.col("name").alias("department"), none.alias("name"))
    people = people.union(info.select("id", none, "name"))
    people = people.union(deals.where(F.col("caller_id").isNotNull()).select("caller_id", none, none))
    return people.groupBy("key").agg(F.min("name").alias("name"), F.min("department").alias("department"))


def dates(facts: DataFrame) -> DataFrame:
    """The days on which something was sold, with their calendar fields."""
    day = F.col("key")
    fields = {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day), "weekday": F.weekday(day) + 1}
    return facts.select(F.col("date_key").alias("key")).distinct().withColumns(fields)


def build_mart(deals: DataFrame, calls: DataFrame, info: DataFrame, mart_dir: str) -> str:
    """Write a new build of the mart and return its folder.

    Tables: ``sales`` and the dimensions ``employee``, ``company``, ``country``,
    ``product`` and ``date``, each with a unique ``key``.
    """
    spark = deals.sparkSession
    builds = [int(n[1:]) for n in files.list_entries(spark, mart_dir) if n.startswith("v")]
    build = versioned.version_path(mart_dir, max(builds, default=-1) + 1)
    sales_facts(deals).write.parquet(f"{build}/sales")
    tables = {
        "employee": employees(calls, info, deals),
        "company": dimension(deals, "company"),
        "country": dimension(deals, "country"),
        "product": dimension(deals, "product_sold"),
        "date": dates(spark.read.parquet(f"{build}/sales")),
    }
    for name, table in tables.items():
        table.write.parquet(f"{build}/{name}")
    files.make_dirs(spark, f"{build}/_SUCCESS")  # from here on readers take this build
    return build


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The sales of the newest complete build with the names of all dimensions."""
    build = versioned.latest_version(spark, mart_dir)
    if build is None:
        raise FileNotFoundError(f"no complete build in {mart_dir}")
    sales = spark.read.parquet(f"{build}/sales")
    people = spark.read.parquet(f"{build}/employee").select(F.col("key").alias("employee_key"), F.col("name").alias("employee"), "department")
    out = sales.join(people, "employee_key", "left")
    for name in ("company", "country", "product"):
        members = spark.read.parquet(f"{build}/{name}").select(F.col("key").alias(f"{name}_key"), F.col("name").alias(name))
        out = out.join(members, f"{name}_key", "left")
    return out.select(
        "id",
        F.col("date_key").alias("sold_on"),
        F.col("employee_key").alias("caller_id"),
        *("employee", "department", "company", "country", "product", "quantity"),
    )


def _names_sql(table: str, column: str) -> str:
    key = f"lower(trim({column}))"
    if column == "country":
        key = f"CASE {key} WHEN 'nederland' THEN 'netherlands' ELSE {key} END"
    return f"""(
  SELECT key, arg_min(name, (-n, name)) AS name FROM (
    SELECT {key} AS key, trim({column}) AS name, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL
  ) GROUP BY key
)"""


# Reference SQL (DuckDB).
SALES_STAR_SCHEMA_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (id) * FROM deals
  WHERE caller_id IS NOT NULL AND product_sold IS NOT NULL AND country IS NOT NULL AND quantity <> 0
), area AS (
  SELECT c.id, min(a.name) AS department FROM employee_calls c JOIN {_names_sql('employee_calls', 'area')} a
  ON lower(trim(c.area)) = a.key GROUP BY c.id
), person AS (SELECT id, min(name) AS employee FROM employee_info GROUP BY id)
SELECT f.id, CAST(f.sold_at AT TIME ZONE 'UTC' AS DATE) AS sold_on, f.caller_id, person.employee, area.department,
       company.name AS company, country.name AS country, product.name AS product, f.quantity
FROM f LEFT JOIN area ON f.caller_id = area.id LEFT JOIN person ON f.caller_id = person.id
LEFT JOIN {_names_sql('deals', 'company')} company ON lower(trim(f.company)) = company.key
LEFT JOIN {_names_sql('deals', 'country')} country
  ON CASE lower(trim(f.country)) WHEN 'nederland' THEN 'netherlands' ELSE lower(trim(f.country)) END = country.key
LEFT JOIN {_names_sql('deals', 'product_sold')} product ON lower(trim(f.product_sold)) = product.key
"""
