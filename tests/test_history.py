"""The history of personal data: applied at once, in parts, and again."""

import datetime as dt

from pyspark.sql import functions as F

from salesfloor.operators import history
from salesfloor.operators.merge import upsert_table
from salesfloor.session import work_dir
from salesfloor.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.select(history.COLUMNS).collect()), key=str)


def test_two_runs_give_the_history_of_one_and_a_rerun_changes_nothing(spark, odd):
    info, changes = read_table(spark, odd, "employee_info"), read_table(spark, odd, "employee_updates")
    whole = _rows(history.update_history(spark, work_dir(spark, "history"), info, changes))
    for split in (changes.approxQuantile("seq", [0.1, 0.5, 0.9], 0)):
        table = work_dir(spark, "history")
        history.update_history(spark, table, info, changes.where(F.col("seq") <= split))
        assert _rows(history.update_history(spark, table, info, changes)) == whole
        assert _rows(history.update_history(spark, table, info, changes)) == whole


def test_open_versions_are_the_merged_table(spark, odd):
    info, changes = read_table(spark, odd, "employee_info"), read_table(spark, odd, "employee_updates")
    table = history.update_history(spark, work_dir(spark, "history"), info, changes)
    now = table.where("valid_to is null").select("id", "name", "address", "sales_amount")
    assert sorted(map(tuple, now.collect()), key=str) == sorted(map(tuple, upsert_table(info, changes).collect()), key=str)


def test_changes_of_one_id_in_many_pieces(spark):
    at = lambda i: dt.datetime(2026, 1, 1) + dt.timedelta(hours=i // 2)
    changes = spark.createDataFrame([(i, i % 3 % 2, at(i)) for i in range(200)], "seq long, id long, changed_at timestamp")
    for size in (1, 7, 1000):
        found = {r["seq"]: r["valid_to"] for r in history.with_next_change(changes, size).collect()}
        for i in range(200):
            later = [j for j in range(i + 1, 200) if j % 3 % 2 == i % 3 % 2]
            assert found[i] == (at(later[0]) if later else None)
