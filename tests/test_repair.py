"""Repaired window tables: the law that a second repair changes nothing, and merging by hand-written rows."""

from __future__ import annotations

import os

import pytest

from ridepulse.plans import repair
from ridepulse.sinks import tables as T
from ridepulse.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("deduplicate", [False, True])
def test_a_second_repair_changes_nothing(spark, scratch, sf, deduplicate):
    def repaired(source: str, name: str) -> str:
        folder = os.path.join(scratch, name)
        status, passengers = table_path(folder, "status_counts"), table_path(folder, "passenger_counts")
        T.create_table(spark, status, T.STATUS_COUNTS_SCHEMA)
        T.create_table(spark, passengers, T.PASSENGER_COUNTS_SCHEMA)
        read_table(spark, data_dir(sf), "filtered_records").write.parquet(table_path(folder, "filtered_records"))
        found = repair.repair_stored_windows(spark, source, status, passengers, deduplicate)
        rows = found.select("ride_status", "count", "window_start", "window_end")
        assert_same_rows(spark_rows(read_table(spark, folder, "status_counts")), spark_rows(rows))
        return folder

    once = repaired(data_dir(sf), "once")
    twice = repaired(once, "twice")
    for name, keys in [("status_counts", ["window_start", "window_end", "ride_status"]), ("passenger_counts", ["window_start", "window_end"])]:
        rows = read_table(spark, once, name)
        assert rows.count() == rows.select(*keys).distinct().count()
        assert read_table(spark, data_dir(sf), name).select(*keys).exceptAll(rows.select(*keys)).distinct().join(rows, keys, "left_anti").count() == 0
        assert_same_rows(spark_rows(read_table(spark, twice, name)), spark_rows(rows))


def test_merge_windows(spark):
    stored = spark.createDataFrame([("a", 5), ("b", 7), ("b", 9), ("c", None), ("c", 2), ("d", None)], "hour string, total long")
    archived = spark.createDataFrame([("a", 50), ("b", 50), ("d", 50), ("e", 3), ("f", None)], "hour string, total long")
    assert spark_rows(repair.merge_windows(stored, archived, ["hour"], "total")) == [
        ("a", 5, "stored"), ("b", 9, "merged"), ("c", 2, "merged"), ("d", None, "stored"), ("e", 3, "restored"), ("f", None, "restored")]
