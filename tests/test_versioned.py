"""Versioned tables: readers take the newest complete version and skip unfinished ones."""

import os

from salesfloor.sources import versioned


def test_incomplete_versions_are_skipped(spark, tmp_path):
    table = str(tmp_path / "t")
    versioned.write_next(spark.createDataFrame([(1,)], "x long"), table)
    versioned.write_next(spark.createDataFrame([(2,)], "x long"), table)
    # A writer that died before committing leaves a folder without a success marker.
    os.makedirs(versioned.version_path(table, 2))
    assert versioned.complete_versions(spark, table) == [0, 1]
    assert [r[0] for r in versioned.read_current(spark, table).collect()] == [2]
    assert versioned.latest_version(spark, table, before=1) == versioned.version_path(table, 0)
