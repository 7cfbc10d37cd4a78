"""Profiles of tables with gaps, repeats and unusual values."""

from datetime import date, datetime, timezone
from decimal import Decimal

from salesfloor.plans.profile import profile_table

SCHEMA = "whole long, part double, small float, price decimal(30,2), text string, flag boolean, day date, moment timestamp"


def test_odd_values_of_every_type(spark):
    moment = datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)
    rows = [
        (2**62 + 1, 0.0, 0.1, Decimal("0.00"), " Ada ", True, date(1969, 12, 31), moment),
        (2**62 + 2, -0.0, 0.1, Decimal("123456789012345678901.23"), "ada", False, date(1969, 12, 31), moment),
        (2**62 + 2, float("nan"), float("nan"), Decimal("123456789012345678901.24"), "  ", True, None, None),
        (None, float("nan"), None, None, "", None, date(2024, 2, 29), None),
        (None, None, None, None, None, None, None, None),
    ]
    found = {r["column_name"]: r for r in profile_table(spark.createDataFrame(rows, SCHEMA), "odd").collect()}
    counts = {c: (r["row_count"], r["nulls"], r["distinct_values"], r["top_rows"]) for c, r in found.items()}
    assert counts == {
        "whole": (5, 2, 2, 2),
        "part": (5, 1, 2, 2),
        "small": (5, 2, 2, 2),
        "price": (5, 2, 3, 1),
        "text": (5, 1, 4, 1),
        "flag": (5, 2, 2, 2),
        "day": (5, 2, 2, 2),
        "moment": (5, 3, 1, 2),
    }
    assert {c: (r["blanks"], r["folded_values"]) for c, r in found.items() if r["blanks"] is not None} == {"text": (2, 2)}
    ranges = {c: (r["lowest"], r["highest"]) for c, r in found.items() if r["lowest"] is not None}
    tenth = 0.10000000149011612
    assert ranges == {"whole": (2.0**62, 2.0**62), "part": (0.0, 0.0), "small": (tenth, tenth), "price": (0.0, 123456789012345678901.23)}
    times = profile_table(spark.createDataFrame(rows, SCHEMA), "odd").selectExpr(
        "column_name", "unix_micros(earliest) AS first", "unix_micros(latest) AS last"
    )
    day = 86_400_000_000
    assert {r[0]: (r[1], r[2]) for r in times.collect() if r[1] is not None} == {
        "day": (-day, 19_782 * day),
        "moment": (-999_995, -999_995),
    }


def test_a_table_without_rows(spark):
    for r in profile_table(spark.createDataFrame([], "id long, name string"), "empty").collect():
        is_text = r["column_name"] == "name"
        assert r[2:6] == (0, 0, 0, 0) and r[6:8] == ((0, 0) if is_text else (None, None)) and r[8:] == (None,) * 4


def test_tasks_hold_only_a_count_for_each_value(spark):
    df = spark.createDataFrame([], SCHEMA)
    plan = profile_table(df, "t")._jdf.queryExecution().executedPlan().toString()
    assert "functions=[partial_count(1)]" in plan
