"""The shared employee view and the caller-to-department lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW_COLUMNS = ["id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"]


def employee_view(calls: DataFrame, info: DataFrame) -> DataFrame:
    """Call statistics left-joined to personal data on ``id``.

    One row per pair of matching rows (repeats on either side multiply), and
    one row with NULL personal fields for a call-statistics row without a
    match.  The join strategy is left to Spark: the info side is broadcast
    only when its measured size is under the broadcast threshold, otherwise
    both sides are shuffled on ``id``.
    """
    return calls.select("id", "area", "calls_made", "calls_successful").join(
        info.select("id", "name", "address", "sales_amount"), on="id", how="left"
    ).select(*VIEW_COLUMNS)


def caller_departments(calls: DataFrame) -> DataFrame:
    """One row per employee id: its smallest non-NULL area as written.

    This is the department a caller's sales and calls are booked to.  It is a
    grouped aggregate with a partial step before the shuffle, so the lookup has
    exactly one row per id and joining it never multiplies facts.
    """
    return calls.groupBy("id").agg(F.min("area").alias("area"))


def with_caller_department(facts: DataFrame, calls: DataFrame, caller_col: str = "caller_id") -> DataFrame:
    """Add the caller's ``area`` to a fact table; unknown callers get NULL.

    Callers should aggregate their facts per caller first where they can, so
    that the join sees one row per caller instead of one per fact.
    """
    depts = caller_departments(calls).withColumnRenamed("id", "_dept_id")
    return facts.join(depts, facts[caller_col] == depts["_dept_id"], "left").drop("_dept_id")
