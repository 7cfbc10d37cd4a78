"""Profiles of raw tables: gaps, repeats, spellings and ranges of every column.

All columns of a table are profiled in one pass.  Equal values are counted before
they are moved, so a value that fills a third of the rows costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfloor.schemas import SCHEMAS

MICROS_PER_DAY = 86_400_000_000


def _cell(position: int, field: T.StructField) -> Column:
    """A value with its column's position: whole numbers, dates and times as a number, others as text.

    Equal values give equal cells, and only these do.
    """
    value, whole, text = F.col(f"`{field.name}`"), F.lit(None), F.lit(None)
    if isinstance(field.dataType, T.IntegralType):
        whole = value
    elif isinstance(field.dataType, T.DateType):
        whole = F.unix_date(value)
    elif isinstance(field.dataType, T.TimestampType):
        whole = F.unix_micros(value)
    elif isinstance(field.dataType, T.FractionalType):
        value = value if isinstance(field.dataType, T.DecimalType) else value.cast("double")
        text = F.when(value == 0, F.lit("0")).otherwise(value.cast("string"))
    else:
        text = value
    return F.struct(F.lit(position).alias("position"), whole.cast("long").alias("whole"), text.cast("string").alias("text"))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``, also if it has no rows.

    ``top_rows`` counts the rows with the most frequent value.  ``blanks`` and
    ``folded_values`` (different values without outer spaces and in lower case) are
    for text, ``lowest`` and ``highest`` for numbers other than NaN, ``earliest`` and
    ``latest`` for dates and times; elsewhere they are null.
    """
    fields = list(enumerate(df.schema.fields))

    def of(kind: type[T.DataType]) -> Column:
        return F.col("position").isin([i for i, f in fields if isinstance(f.dataType, kind)])

    # A task holds every different value of its rows, so it keeps no more than a count with each.
    cells = df.select(F.inline(F.array(*[_cell(i, f) for i, f in fields])))
    values = cells.groupBy("position", "whole", "text").agg(F.count("*").alias("n"))
    real = F.when(of(T.FractionalType), F.col("text")).cast("double")
    values = values.withColumns(
        {
            "number": F.when(of(T.IntegralType), F.col("whole").cast("double")).otherwise(F.nanvl(real, F.lit(None).cast("double"))),
            "moment": F.when(of(T.DateType), F.col("whole") * MICROS_PER_DAY).when(of(T.TimestampType), F.col("whole")),
            "folded": F.when(of(T.StringType), F.lower(F.trim("text"))),
        }
    )
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in ("number", "moment") for f in (F.min, F.max)]
    wider = [f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in ("number", "moment") for f in (F.min, F.max)]
    known = F.col("whole").isNotNull() | F.col("text").isNotNull()
    folds = values.groupBy("position", "folded").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.count_if(known).alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
        *ranges,
    )
    found = folds.groupBy("position").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "nulls", "distinct_values")],
        F.max("top_rows").alias("top_rows"),
        F.sum(F.when(F.col("folded") == "", F.col("row_count"))).alias("blanks"),
        F.count("folded").alias("folded_values"),
        *wider,
    )
    columns = [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in fields]
    named = df.sparkSession.createDataFrame(columns, "position int, column_name string, is_text boolean")
    out = named.join(found, "position", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "nulls", "distinct_values", "top_rows")]
    texts = [F.when(F.col("is_text"), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("blanks", "folded_values")]
    return out.select(
        F.lit(name).alias("table_name"),
        "column_name",
        *counts,
        *texts,
        F.col("min_number").alias("lowest"),
        F.col("max_number").alias("highest"),
        F.timestamp_micros("min_moment").alias("earliest"),
        F.timestamp_micros("max_moment").alias("latest"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, one row per table and column."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


# Reference SQL (DuckDB).


def _column_sql(table: str, field: T.StructField) -> str:
    c, kind = field.name, field.dataType
    text, number = isinstance(kind, T.StringType), isinstance(kind, T.NumericType)
    blanks = f"count(*) FILTER (trim({c}) = '')" if text else "NULL"
    folded = f"count(DISTINCT lower(trim({c})))" if text else "NULL"
    low, high = (f"{f}({c}::DOUBLE) FILTER (NOT isnan({c}::DOUBLE))" if number else "NULL" for f in ("min", "max"))
    early, late = ("NULL" if text or number else f"{f}({c}::TIMESTAMP AT TIME ZONE 'UTC')" for f in ("min", "max"))
    if isinstance(kind, T.TimestampType):
        early, late = f"min({c})", f"max({c})"
    return f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER ({c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0)::BIGINT AS top_rows,
       {blanks}::BIGINT AS blanks, {folded}::BIGINT AS folded_values, {low}::DOUBLE AS lowest, {high}::DOUBLE AS highest,
       {early}::TIMESTAMPTZ AS earliest, {late}::TIMESTAMPTZ AS latest
FROM {table}"""


INPUT_PROFILE_SQL = "\nUNION ALL".join(_column_sql(t, f) for t, schema in SCHEMAS.items() for f in schema.fields)
