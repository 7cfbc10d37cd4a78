"""The nightly job counts clean rows only and keeps earlier reports when it fails."""

import os

import pytest

from salesfloor.plans import batch, nightly, quality
from salesfloor.session import work_dir
from salesfloor.sources.tables import read_table
from tests.oracle import check_against_sql, data_dir


def _files(folder):
    found = {}
    for name in batch.REPORT_NAMES:
        assert [f for f in os.listdir(f"{folder}/{name}") if not f.startswith(".")] == [f"{name}.csv"]
        with open(f"{folder}/{name}/{name}.csv", encoding="utf-8") as file:
            found[name] = file.read()
    return found


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_breakdown_of_clean_rows_and_reruns(spark, tables, monkeypatch):
    names = ("employee_calls", "employee_info", "employee_updates", "deals")
    inputs = [read_table(spark, data_dir(tables), n) for n in names]
    out = work_dir(spark, "nightly-reports")
    folder = work_dir(spark, "nightly")
    check_against_sql(nightly.nightly_reports(*inputs, folder, out), data_dir(tables), nightly.NIGHTLY_BREAKDOWN_SQL)
    first = _files(out)
    for name, rows in (("employee_calls", inputs[0].count()), ("deals", inputs[3].count())):
        assert spark.read.parquet(f"{folder}/{name}").count() == rows
        assert spark.read.parquet(f"{folder}/{name}/status=quarantined").where("reason IS NULL").count() == 0

    def stop(*_):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(quality, "validate_deals", stop)
        nightly.nightly_reports(*[t.limit(5) for t in inputs], work_dir(spark, "nightly"), out)
    assert _files(out) == first
    nightly.nightly_reports(*inputs, work_dir(spark, "nightly"), out)
    assert _files(out) == first
