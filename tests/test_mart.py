"""The sales data mart: unique keys, and builds that readers see whole."""

import pytest
from pyspark.sql import functions as F

from salesfloor.plans import mart
from salesfloor.session import work_dir
from salesfloor.sources import versioned
from salesfloor.sources.tables import read_table


def test_every_fact_key_is_once_in_its_dimension(spark, odd):
    folder = work_dir(spark, "mart")
    build = mart.build_mart(*[read_table(spark, odd, n) for n in ("deals", "employee_calls", "employee_info")], folder)
    sales = spark.read.parquet(f"{build}/sales")
    assert sales.count() == sales.select("id").distinct().count() > 0
    for name in ("employee", "company", "country", "product", "date"):
        members = spark.read.parquet(f"{build}/{name}")
        assert members.count() == members.select("key").distinct().count()
        keyed = sales.where(F.col(f"{name}_key").isNotNull())
        assert keyed.join(members, keyed[f"{name}_key"] == members["key"], "left_anti").count() == 0


def test_a_rerun_replaces_the_mart_and_a_stopped_one_does_not(spark, odd, monkeypatch):
    folder = work_dir(spark, "mart")
    deals, calls, info = (read_table(spark, odd, n) for n in ("deals", "employee_calls", "employee_info"))
    with pytest.raises(FileNotFoundError):
        mart.read_mart(spark, folder)
    first = mart.build_mart(deals, calls, info, folder)
    rows = mart.read_mart(spark, folder).count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(mart, "dates", stop)
        mart.build_mart(deals.limit(10), calls, info, folder)
    assert versioned.latest_version(spark, folder) == first and mart.read_mart(spark, folder).count() == rows
    mart.build_mart(deals.where("quantity = 1"), calls, info, folder)
    assert 0 < mart.read_mart(spark, folder).count() < rows
    assert {r[0] for r in mart.read_mart(spark, folder).select("quantity").distinct().collect()} == {1}
