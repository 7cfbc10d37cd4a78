"""Validation and merge jobs agree with their reference SQL, and keep their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesfloor.operators import merge
from salesfloor.plans import jobs, quality
from tests.oracle import check_against_sql, data_dir

CASES = [
    ("ingest_employee_calls", quality.INGEST_EMPLOYEE_CALLS_SQL, "id"),
    ("ingest_employee_info", quality.INGEST_EMPLOYEE_INFO_SQL, "id"),
    ("ingest_deals", quality.INGEST_DEALS_SQL, "id"),
    ("ingest_call_log", quality.INGEST_CALL_LOG_SQL, "call_id"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_validation_matches_sql(spark, folder, name, sql, key):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    check_against_sql(df, tables, sql)
    clean = df.where(F.col("status") == "clean")
    assert clean.count() == clean.select(key).distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, folder):
    tables = data_dir(folder)
    check_against_sql(jobs.upsert_employee_info(spark, tables), tables, merge.UPSERT_EMPLOYEE_INFO_SQL)


def test_upsert_in_two_batches_equals_one(spark, odd):
    from salesfloor.sources.tables import read_table

    info = read_table(spark, odd, "employee_info")
    changes = read_table(spark, odd, "employee_updates")
    split = changes.approxQuantile("seq", [0.5], 0.0)[0]
    first = merge.upsert_table(info, changes.where(F.col("seq") <= split))
    # Rows carry no seq, so the second batch is merged onto the first result.
    second = merge.apply_changes(first, merge.last_changes(changes.where(F.col("seq") > split)))
    once = merge.upsert_table(info, changes)
    assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    again = merge.upsert_table(once, changes)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_upsert_in_place_rerun_leaves_table_unchanged(spark, odd, tmp_path):
    from salesfloor.sources import versioned
    from salesfloor.sources.tables import read_table

    table = str(tmp_path / "people")
    versioned.write_next(read_table(spark, odd, "employee_info"), table)
    changes = read_table(spark, odd, "employee_updates")
    first = sorted(map(tuple, merge.upsert_table_in_place(spark, table, changes).collect()), key=str)
    second = sorted(map(tuple, merge.upsert_table_in_place(spark, table, changes).collect()), key=str)
    assert first == second
    assert versioned.complete_versions(spark, table) == [0, 1, 2]


def test_validation_of_in_memory_rows(spark):
    # Made-up rows: an exact copy, a conflicting id, a bad area and a negative count.
    rows = [(1, "IT", 5, 1), (1, "IT", 5, 1), (1, "IT", 5, 1), (2, "hr ", 3, 2), (2, "HR", 3, 2),
            (3, "Sales", 1, 0), (4, "Games", -1, 0), (5, None, 1, 1)]
    df = spark.createDataFrame(rows, "id long, area string, calls_made int, calls_successful int")
    got = sorted(map(tuple, quality.validate_employee_calls(df).collect()), key=str)
    assert got == sorted(
        [
            (1, "IT", 5, 1, "clean", None),
            (1, "IT", 5, 1, "quarantined", "duplicate"),
            (1, "IT", 5, 1, "quarantined", "duplicate"),
            (2, "hr ", 3, 2, "quarantined", "conflicting_id"),
            (2, "HR", 3, 2, "quarantined", "conflicting_id"),
            (3, "Sales", 1, 0, "quarantined", "bad_area"),
            (4, "Games", -1, 0, "quarantined", "negative_count"),
            (5, None, 1, 1, "quarantined", "bad_area"),
        ],
        key=str,
    )


def test_upsert_ignores_changes_after_a_moment(spark):
    # Made-up changes: the second one comes a day later.
    base = spark.createDataFrame([(1, "A", "x", 1.0)], "id long, name string, address string, sales_amount double")
    rows = [(1, 1, "upsert", "2026-01-01", "B"), (2, 1, "delete", "2026-01-02", None)]
    changes = spark.createDataFrame(rows, "seq long, id long, op string, day string, name string").select(
        "seq", "id", "op", F.to_timestamp("day").alias("changed_at"), "name",
        F.lit("y").alias("address"), F.lit(2.0).alias("sales_amount"),
    )
    until = dt.datetime(2026, 1, 1, 12)
    assert [r["name"] for r in merge.upsert_table(base, changes, as_of=until).collect()] == ["B"]
    assert merge.upsert_table(base, changes).count() == 0
