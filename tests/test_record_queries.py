"""Record-level queries on a few messages with hand-written results.

All messages are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import Observation

from ridepulse.operators import windows as W
from ridepulse.plans import records, windows
from ridepulse.sources.messages import ENVELOPE_SCHEMA


def at(hms: str) -> datetime:
    return datetime.fromisoformat(f"2021-06-05T{hms}")


def ride(ride_id, status, passengers, time) -> bytes:
    return json.dumps({"ride_id": ride_id, "ride_status": status, "passenger_count": passengers,
                       "timestamp": f"2021-06-05T{time}Z"}).encode()


NO_COUNT = json.dumps({"ride_id": "k", "ride_status": "pickup", "timestamp": "2021-06-05T10:00:00Z"}).encode()
# message id, publish time, payload
MESSAGES = [
    (1, "10:00:00", ride("k", "pickup", 2, "09:59:59")),   # published one second after its window, within the grace
    (1, "10:00:00", ride("k", "pickup", 2, "09:59:59")),   # the same message again
    (2, "10:10:00", ride("m", "pickup", None, "09:40:00")),  # late
    (3, "10:59:59.999999", ride("k", "dropoff", 2, "10:59:59")),
    (4, "11:00:00", ride("m", "enroute", 1, "11:00:00")),
    (5, "11:00:01", ride("m", "Dropoff", 1, "11:00:00")),
    (6, "11:00:02", b"{'ride_id'"),
    (7, "11:00:03", NO_COUNT),
    (8, "11:00:20", ride("k", "dropoff", 4, "10:59:00")),  # just past the grace: late
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed"))
    rows = [(i, at(time), "rides-live", payload) for i, time, payload in MESSAGES]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{path}/ride_messages.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_filters(spark, folder):
    assert rows(records.filter_status(spark, folder), "message_id", "ride_status") == [
        (1, "pickup"), (2, "pickup"), (3, "dropoff"), (8, "dropoff")]
    assert records.filter_pickups(spark, folder).orderBy("message_id").select("message_id", "passenger_count").collect() == [
        (1, 2), (2, None)]


def test_rejects(spark, folder):
    assert [tuple(r) for r in records.reject_not_json(spark, folder).collect()] == [
        (6, at("11:00:02"), "rides-live", b"{'ride_id'")]
    assert [tuple(r) for r in records.reject_missing_field(spark, folder).collect()] == [
        (7, at("11:00:03"), NO_COUNT, "passenger_count")]


def test_stamp_with_a_fixed_clock(spark, folder):
    stamped = records.stamp_processed(spark, folder, clock="2021-06-05 12:30:15.75")
    assert stamped.columns == ["ride_id", "timestamp", "ride_status", "passenger_count", "processed"]
    assert {r.processed for r in stamped.collect()} == {at("12:30:15")} and stamped.count() == 4


def test_tumbling_window(spark, folder):
    hour = (at("10:00:00"), at("11:00:00"))
    assert rows(records.tumbling_window(spark, folder), "message_id", "window_start", "window_end") == [
        (1, *hour), (2, *hour), (3, *hour), (8, at("11:00:00"), at("12:00:00"))]


def test_late_records_are_reported(spark, folder):
    dropped = Observation("late")
    counts = windows.event_time_window_counts(spark, folder, dropped=dropped)
    assert rows(counts, "ride_status", "count", "window_start") == [("dropoff", 1, at("10:00:00")), ("pickup", 1, at("09:00:00"))]
    assert dropped.get == {"late_records": 2}
    assert rows(windows.event_time_late_records(spark, folder), "window_start", "ride_status", "late_records") == [
        (at("09:00:00"), "pickup", 1), (at("10:00:00"), "dropoff", 1)]


def test_any_key_and_field(spark):
    """Fares per zone: one taxi counts once a window when deduplicating."""
    trips = spark.createDataFrame(
        [(1, at("10:01:00"), "north", "t1", 5), (2, at("10:02:00"), "north", "t1", 7), (3, at("10:03:00"), "south", "t1", 1),
         (4, at("11:00:00"), "north", "t2", 9)],
        "message_id long, publish_time timestamp, zone string, taxi string, fare long")
    windowed = W.with_window(trips)
    columns = ("window_start", "zone", "count", "total")
    assert rows(W.aggregate_windows(windowed, "zone", "fare"), *columns) == [
        (at("10:00:00"), "north", 2, 12), (at("10:00:00"), "south", 1, 1), (at("11:00:00"), "north", 1, 9)]
    assert rows(W.aggregate_windows(windowed, "zone", "fare", True, identity="taxi"), *columns) == [
        (at("10:00:00"), "north", 1, 5), (at("10:00:00"), "south", 1, 1), (at("11:00:00"), "north", 1, 9)]
