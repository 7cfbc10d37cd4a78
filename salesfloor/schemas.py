"""Declared schemas of the inputs, so no job pays for type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

EMPLOYEE_CALLS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("calls_made", T.IntegerType()),
        T.StructField("calls_successful", T.IntegerType()),
    ]
)

EMPLOYEE_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
    ]
)

DEALS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_sold", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sold_at", T.TimestampType()),
    ]
)

CALL_LOG = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EMPLOYEE_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
    ]
)

DEPARTMENT_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("target_units", T.LongType()),
        T.StructField("target_sales", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "employee_calls": EMPLOYEE_CALLS,
    "employee_info": EMPLOYEE_INFO,
    "deals": DEALS,
    "call_log": CALL_LOG,
    "employee_updates": EMPLOYEE_UPDATES,
    "department_targets": DEPARTMENT_TARGETS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Raises a ``ValueError`` naming the missing columns, so a wrong input fails
    before any work is scheduled.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
