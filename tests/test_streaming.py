"""Streams give the batch answer whatever the batch sizes and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from salesfloor.plans import streams
from salesfloor.sources import partitions
from salesfloor.sources.partitions import current_partitions
from salesfloor.sources.tables import read_table
from salesfloor.streaming import deals, merge
from tests.oracle import assert_same_rows, check_against_sql, data_dir, duckdb_rows


def _split(src_file, folder, parts):
    """Copy a table into several files, in file order, as a stream source."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        # A file stream reads files oldest first; give each a distinct time.
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def _stage(tmp_path, table, parts=6, folder="odd"):
    src = data_dir(folder)
    staged = tmp_path / f"{table}_all"
    names = _split(os.path.join(src, f"{table}.parquet"), str(staged), parts)
    live = tmp_path / f"{table}_live"
    os.makedirs(live)
    return names, str(live)


def _restarting(tmp_path, table, run, folder="odd"):
    """Feed half the files, stop, feed the rest, restart from the same checkpoint."""
    names, live = _stage(tmp_path, table, folder=folder)
    half = len(names) // 2
    for n in names[:half]:
        os.link(n, os.path.join(live, os.path.basename(n)))
    run(live)
    for n in names[half:]:
        os.link(n, os.path.join(live, os.path.basename(n)))
    return run(live)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _due_hours():
    """Hours whose deadline, two hours after their end, lies before the log's last records arrived."""
    _, rows = duckdb_rows(
        data_dir("sf0.01"),
        """WITH l AS (SELECT *, row_number() OVER () AS n FROM call_log),
        clock AS (SELECT median(received_at) AS at FROM (SELECT received_at FROM l ORDER BY n DESC LIMIT 21)),
        h AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, started_at) AS hour FROM l
              WHERE received_at <= time_bucket(INTERVAL 1 HOUR, started_at) + INTERVAL 3 HOUR)
        SELECT epoch_us(hour) FROM h, clock WHERE hour + INTERVAL 3 HOUR < clock.at""",
    )
    return {r[0] for r in rows}


def _closed_in_time(closed):
    return {r[0] for r in closed.selectExpr("unix_micros(window_start)").distinct().collect()}


def test_employee_info_merge_with_restart(spark, tmp_path):
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    base = read_table(spark, data_dir("odd"), "employee_info")
    result = _restarting(
        tmp_path,
        "employee_updates",
        lambda src: merge.employee_info_merge(spark, base, src, target, ckpt, files_per_batch=1),
    )
    _, expected = duckdb_rows(data_dir("odd"), merge.EMPLOYEE_INFO_MERGE_SQL)
    assert_same_rows(_rows(result), expected)


def test_merge_batch_replay_changes_nothing(spark):
    base = read_table(spark, data_dir("odd"), "employee_info")
    changes = read_table(spark, data_dir("odd"), "employee_updates")
    once = merge.merge_batch(merge._initial(base), changes).checkpoint()
    twice = merge.merge_batch(once, changes)
    assert sorted(_rows(once), key=str) == sorted(_rows(twice), key=str)


def test_stream_jobs_over_table_folder(spark):
    check_against_sql(streams.stream_country_units(spark, data_dir("sf0.01")), data_dir("sf0.01"), deals.COUNTRY_UNITS_SQL)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import datetime as dt

    import pandas as pd

    from salesfloor.schemas import EMPLOYEE_INFO

    # Made-up employees and one made-up change.
    base = spark.createDataFrame([(i, f"n{i}", "a", 1.0) for i in range(1, 201)], EMPLOYEE_INFO)
    src, table, ckpt = tmp_path / "changes", str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(src)
    merge.employee_info_merge(spark, base, str(src), table, ckpt)

    before = current_partitions(spark, table)
    change = pd.DataFrame(
        {"seq": [1], "id": [5], "op": ["upsert"], "changed_at": [pd.Timestamp(dt.datetime(2026, 1, 1), tz="UTC")],
         "name": ["Five"], "address": ["b"], "sales_amount": [2.0]}
    )
    change.to_parquet(src / "c1.parquet", coerce_timestamps="us")
    result = merge.employee_info_merge(spark, base, str(src), table, ckpt)
    after = current_partitions(spark, table)
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1
    assert result.where("id = 5").collect()[0]["name"] == "Five"
    assert result.count() == 200


def test_only_named_partitions_are_read(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(40).selectExpr("id", "id % 4 AS bucket")
    partitions.replace_partitions(spark, rows, table, "bucket", 0)
    some = partitions.read_partitions(spark, table, "id long, bucket long", ["bucket=2", "bucket=9"])
    assert {r["id"] % 4 for r in some.collect()} == {2}
    assert all("/bucket=2/" in f for f in some.inputFiles())
