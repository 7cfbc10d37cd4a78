"""Calls traced to sales, calls in progress, and the forecast of call volumes."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesfloor.operators.asof import last_event_before
from salesfloor.operators.concurrency import open_at_starts
from salesfloor.plans import jobs
from tests.oracle import data_dir


def _at(seconds):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("piece_seconds", [1, 50, 100_000])
def test_last_event_equals_a_full_search(spark, piece_seconds):
    rng = random.Random(3)
    events = [(i, rng.choice([1, 1, 1, 2, None]), _at(rng.randrange(400))) for i in range(300)]
    rows = [(i, rng.choice([1, 1, 2, 3, None]), _at(rng.randrange(500))) for i in range(200)] + [(999, 1, None)]
    found = last_event_before(
        spark.createDataFrame(rows, "row long, key long, t timestamp"),
        spark.createDataFrame(events, "event_id long, key long, happened timestamp"),
        "key", "t", "happened", "event_id", piece_seconds=piece_seconds,
    )
    got = {r["row"]: r["event"] and r["event"]["event_id"] for r in found.collect()}
    for row, key, t in rows:
        before = [(h, i) for i, k, h in events if t and k == key and k is not None and h <= t]
        assert got[row] == (max(before)[1] if before else None)
    assert len(got) == len(rows)


@pytest.mark.parametrize("piece_seconds", [1, 7, 100_000])
def test_open_intervals_equal_a_full_count(spark, piece_seconds):
    rng = random.Random(4)
    spans = [(s, s + rng.choice([1, 2, 30])) for s in (rng.randrange(-50, 200) for _ in range(300))]
    rows = spark.createDataFrame([(a * 1_000_000, b * 1_000_000) for a, b in spans], "a long, b long")
    found = open_at_starts(rows, F.col("a"), F.col("b"), piece_seconds).collect()
    assert len(found) == len({a for a, _ in spans})
    for r in found:
        t = r["at"] // 1_000_000
        assert r["started"] == sum(a == t for a, _ in spans)
        assert r["open"] == sum(a <= t < b for a, b in spans)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_four_weeks_earlier(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/call_log.parquet")
    rows = jobs.call_volume_forecast(spark, data_dir(folder)).orderBy("day").collect()
    per_day = {r[0]: r[1] for r in log.groupBy(F.to_date("started_at")).agg(F.count_distinct("call_id")).collect()}
    last = max(per_day)
    assert [r["day"] for r in rows] == [last + dt.timedelta(i) for i in range(-27, 29)]
    assert [r["calls"] for r in rows] == [per_day.get(r["day"], 0) if r["day"] <= last else None for r in rows]
    assert all(r["forecast"] >= 0 for r in rows)
    errors = sum(abs(r["forecast"] - r["calls"]) for r in rows[:28])
    assert errors <= sum(abs(per_day[r["day"] - dt.timedelta(28)] - r["calls"]) for r in rows[:28])
