"""The batch report job publishes whole files, all or nothing, and reruns cleanly."""

import os

import pytest
from pyspark.sql import functions as F

from salesfloor.operators.employees import employee_view
from salesfloor.plans import batch, jobs, reports
from salesfloor.schemas import DEALS, EMPLOYEE_INFO
from salesfloor.sources.csv import read_csv, write_single_csv
from salesfloor.sources.tables import read_table, table_path


def _run(spark, tables, out):
    return batch.run_all_reports(
        spark,
        table_path(tables, "employee_calls"),
        table_path(tables, "employee_info"),
        table_path(tables, "deals"),
        str(out),
        input_format="parquet",
    )


def test_eight_single_file_reports(spark, odd, tmp_path):
    counts = dict(map(tuple, _run(spark, odd, tmp_path).collect()))
    assert sorted(counts) == sorted(batch.REPORT_NAMES)
    for name in batch.REPORT_NAMES:
        assert os.listdir(tmp_path / name) == [f"{name}.csv"]
        with open(tmp_path / name / f"{name}.csv", encoding="utf-8") as fh:
            header = fh.readline().strip()
        assert header
    view = employee_view(read_table(spark, odd, "employee_calls"), read_table(spark, odd, "employee_info"))
    it = reports.it_data(view)
    back = read_csv(spark, str(tmp_path / "it_data" / "it_data.csv"), it.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in it.collect()]
    assert counts["it_data"] == 100


def test_csv_inputs_are_read_in_parallel_where_allowed(spark, odd, tmp_path):
    names = ("employee_calls", "employee_info", "deals")
    paths = [write_single_csv(read_table(spark, odd, n), str(tmp_path / n), f"{n}.csv") for n in names]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for line_breaks in (True, False):
            sales = batch.read_input(spark, paths[2], DEALS, line_breaks=line_breaks)
            assert (sales.rdd.getNumPartitions() > 1) is not line_breaks
        counts = batch.run_all_reports(spark, *paths, str(tmp_path / "out"), line_breaks=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, _run(spark, odd, tmp_path / "parquet").collect()))


def test_rows_of_published_files_are_counted(spark, odd, tmp_path):
    calls = read_table(spark, odd, "employee_calls")
    none = calls.join(calls.where("id < 0"), "id").groupBy("id").count()
    plans = {"all": (calls, []), "none": (none, []), "fixed": (spark.createDataFrame([], calls.schema), [])}
    assert batch.publish_reports(spark, plans, str(tmp_path)) == [("all", calls.count()), ("none", 0), ("fixed", 0)]


def test_rerun_replaces_and_failure_keeps_old_output(spark, odd, tmp_path):
    _run(spark, odd, tmp_path)
    before = {n: (tmp_path / n / f"{n}.csv").read_bytes() for n in batch.REPORT_NAMES}
    with pytest.raises(Exception):
        batch.run_all_reports(
            spark,
            table_path(odd, "employee_calls"),
            table_path(odd, "employee_info"),
            str(tmp_path / "no_such_input.parquet"),
            str(tmp_path),
            input_format="parquet",
        )
    after = {n: (tmp_path / n / f"{n}.csv").read_bytes() for n in batch.REPORT_NAMES}
    assert before == after
    _run(spark, odd, tmp_path)
    for name in batch.REPORT_NAMES:
        assert os.listdir(tmp_path / name) == [f"{name}.csv"]


def test_single_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up rows for the test: spaces, commas, quotes, line breaks, empty text.
    rows = [
        (1, "  Zoë van der Berg ", 'Hof 1, "De Tuin"\n2e etage, 1234 AB, Zwolle', 1234.5),
        (1, "  Zoë van der Berg ", 'Hof 1, "De Tuin"\n2e etage, 1234 AB, Zwolle', 1234.5),
        (2, None, None, None),
        (3, "", "", 0.01),
        (4, "Ann", "x", 12345678.91),
    ]
    df = spark.createDataFrame(rows, EMPLOYEE_INFO)
    path = write_single_csv(df, str(tmp_path / "out"), "people.csv")
    assert os.listdir(tmp_path / "out") == ["people.csv"]
    back = read_csv(spark, path, EMPLOYEE_INFO)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_empty_table_gives_header_only_file(spark, tmp_path):
    df = spark.createDataFrame([], EMPLOYEE_INFO)
    path = write_single_csv(df, str(tmp_path / "empty"), "empty.csv")
    with open(path, encoding="utf-8") as fh:
        assert fh.read().strip() == "id,name,address,sales_amount"


def test_export_job_round_trip(spark, odd):
    back = jobs.publish_employee_info_csv(spark, odd)
    original = read_table(spark, odd, "employee_info")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, original.collect()), key=str)


def test_cancelled_run_leaves_earlier_reports_whole(spark, odd, sf001, tmp_path):
    import threading

    _run(spark, odd, tmp_path)
    old = {n: (tmp_path / n / f"{n}.csv").read_bytes() for n in batch.REPORT_NAMES}
    timer = threading.Timer(1.5, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        _run(spark, sf001, tmp_path)
        finished = True
    except Exception:
        finished = False
    timer.cancel()
    now = {n: (tmp_path / n / f"{n}.csv").read_bytes() for n in batch.REPORT_NAMES}
    for name in batch.REPORT_NAMES:
        assert os.listdir(tmp_path / name) == [f"{name}.csv"]
    if not finished:
        assert now == old
    _run(spark, sf001, tmp_path)
    counts = dict(map(tuple, _run(spark, sf001, tmp_path).collect()))
    for name in batch.REPORT_NAMES:
        with open(tmp_path / name / f"{name}.csv", encoding="utf-8") as fh:
            assert sum(1 for _ in fh) >= counts[name] + 1


def test_command_line_publishes_reports(odd, tmp_path, capsys, spark):
    from salesfloor.__main__ import main

    main(
        [
            table_path(odd, "employee_calls"),
            table_path(odd, "employee_info"),
            table_path(odd, "deals"),
            str(tmp_path / "cli"),
            "--format",
            "parquet",
        ]
    )
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert sorted(printed) == sorted(batch.REPORT_NAMES)
    for name in batch.REPORT_NAMES:
        assert os.listdir(tmp_path / "cli" / name) == [f"{name}.csv"]


def test_csv_reader_handles_export_quirks(spark, tmp_path):
    from salesfloor.schemas import EMPLOYEE_CALLS
    from salesfloor.sources.csv import read_csv_inferred

    # Made-up export: CRLF line ends, a quoted comma, doubled quotes, an empty
    # quoted field and an empty unquoted field.
    text = (
        'id,name,address,sales_amount\r\n'
        '1,"Doe, John","Hof ""De Tuin"" 1, 1234 AB, Zwolle",1000.5\r\n'
        '2,"",,\r\n'
    )
    path = tmp_path / "info.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = sorted(map(tuple, read_csv(spark, str(path), EMPLOYEE_INFO).collect()), key=str)
    assert rows == [(1, "Doe, John", 'Hof "De Tuin" 1, 1234 AB, Zwolle', 1000.5), (2, "", None, None)]
    calls = tmp_path / "calls.csv"
    calls.write_bytes(b"id,area,calls_made,calls_successful\r\n1,IT,50,10\r\n2,HR,,3\r\n")
    inferred = read_csv_inferred(spark, str(calls))
    assert [f.dataType.simpleString() for f in inferred.schema] == ["int", "string", "int", "int"]
    assert sorted(map(tuple, inferred.collect())) == [(1, "IT", 50, 10), (2, "HR", None, 3)]
    typed = read_csv(spark, str(calls), EMPLOYEE_CALLS)
    assert sorted(map(tuple, typed.collect())) == [(1, "IT", 50, 10), (2, "HR", None, 3)]


def test_csv_without_line_breaks_is_read_in_parallel(spark, tmp_path):
    numbers = spark.range(50_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    path = write_single_csv(numbers, str(tmp_path), "numbers.csv")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "500000")
    try:
        split = read_csv(spark, path, numbers.schema, line_breaks=False)
        assert split.rdd.getNumPartitions() > 1
        assert read_csv(spark, path, numbers.schema).rdd.getNumPartitions() == 1
        assert split.exceptAll(numbers).count() == 0 and split.count() == 50_000
    finally:
        spark.conf.set(size, before)


def test_mailing_list_keeps_empty_and_missing_areas_apart(spark, tmp_path):
    # Made-up people.
    rows = [(None, "A", "x", None), ("", "B", "y", "1234 AB"), ("R&D / IT", "C", None, None), ("none", "", "z", None)]
    people = spark.createDataFrame(rows, "area string, name string, address string, zipcode string")
    back = jobs.publish_mailing_list(people, str(tmp_path / "list"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert len([n for n in os.listdir(tmp_path / "list") if n.startswith("department=")]) == 4
