"""Audits of stored tables on a few rows made up for the test, with the expected rows written by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from ridepulse.plans import audit
from ridepulse.sinks import tables as T
from ridepulse.sources.tables import table_path


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2026-02-24T{text}")


ARCHIVE = [
    ("a", at("07:00:00"), "pickup", 1, at("07:00:01")),  # on the lower limit: outside
    ("b", at("07:00:00.000001"), "pickup", 2, at("07:00:02")),
    ("b", at("07:30:00"), "pickup", 4, at("07:30:00")),  # a repeat counts again
    ("c", at("08:00:00"), "pickup", 8, at("08:00:04")),  # on the upper limit: inside
    ("d", at("08:00:00.000001"), "pickup", 16, at("08:00:00")),
    ("e", at("07:10:00"), "pickup", None, at("07:10:10")),
    ("b", at("07:40:00"), "dropoff", 32, at("07:40:06")),
    ("b", at("07:40:00"), "dropoff", 32, at("09:00:00")),
    (None, at("07:50:00"), "dropoff", 1, at("07:50:01")),
    ("f", None, "dropoff", 1, at("07:55:00")),
]


@pytest.fixture()
def folder(spark, scratch) -> str:
    spark.createDataFrame(ARCHIVE, T.FILTERED_RECORDS_SCHEMA).write.parquet(table_path(scratch, "filtered_records"))
    counts = [("pickup", 5, at("07:00:00"), at("08:00:00")), ("dropoff", 3, at("07:00:00"), at("08:00:00")),
              ("pickup", 9, at("07:59:00"), at("08:00:00")), ("pickup", 1, at("06:00:00"), at("07:00:00")), ("pickup", 5, at("07:00:00"), at("08:00:00"))]
    spark.createDataFrame(counts, T.STATUS_COUNTS_SCHEMA).write.parquet(table_path(scratch, "status_counts"))
    sums = [(7, at("07:00:00"), at("08:00:00")), (None, at("07:00:00"), at("08:00:00")), (3, at("08:00:00"), at("09:00:00"))]
    spark.createDataFrame(sums, T.PASSENGER_COUNTS_SCHEMA).write.parquet(table_path(scratch, "passenger_counts"))
    return scratch


def test_passenger_total_between_two_times(spark, folder):
    assert audit.audit_passenger_total(spark, folder, "2026-02-24 07:00:00", "2026-02-24 08:00:00").collect() == [(14,)]
    assert audit.audit_passenger_total(spark, folder, "2026-02-24 09:00:00", "2026-02-24 10:00:00").collect() == [(None,)]


def test_duplicates_of_dropoffs_processed_before_a_time(spark, folder):
    assert audit.audit_duplicates(spark, folder, "2026-02-24 09:00:00").collect() == [(2, 2)]
    assert audit.audit_duplicates(spark, folder, "2026-02-24 09:00:01").collect() == [(2, 3)]


def test_latest_rows_come_first(spark, folder):
    assert [tuple(r) for r in audit.latest_passenger_counts(spark, folder, 2).collect()] == [
        (3, at("08:00:00"), at("09:00:00")), (7, at("07:00:00"), at("08:00:00"))]
    assert [(r.ride_status, r["count"]) for r in audit.latest_status_counts(spark, folder, 4).collect()] == [
        ("pickup", 9), ("dropoff", 3), ("pickup", 5), ("pickup", 5)]
    assert [(r.ride_id, r.processed) for r in audit.latest_filtered_records(spark, folder, 3).collect()] == [
        ("b", at("09:00:00")), ("c", at("08:00:04")), ("d", at("08:00:00"))]


def test_lag_per_hour_of_processing(spark, folder):
    """Lags of the hour from 7: 0, 1, 1, 1.999999, 6 and 10 s; a lag can be just below 0."""
    rows = {r.window_start.hour: tuple(r)[1:] for r in audit.audit_lag(spark, folder).collect()}
    assert rows[7] == pytest.approx((6, 0.0, 10.0, 1.4999995, 9.8))
    assert rows[8] == pytest.approx((2, -0.000001, 4.0, 1.9999995, 3.95999999))
    assert rows[9] == pytest.approx((1, 4800.0, 4800.0, 4800.0, 4800.0))
