"""Lateness and backlog against plain Python over every stored message and delivery."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from ridepulse.plans import deliveries
from tests import brute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]
HOUR, MINUTE = timedelta(hours=1), timedelta(minutes=1)


def first_arrivals(folder: str) -> dict[int, datetime]:
    out: dict[int, datetime] = {}
    for r in pq.read_table(f"{folder}/message_deliveries.parquet").to_pylist():
        if r["subscription"] == "rides-live":
            at = r["delivered_at"].astimezone(timezone.utc).replace(tzinfo=None)
            out[r["message_id"]] = min(at, out.get(r["message_id"], at))
    return out


def dropped(arrivals: list[tuple[datetime, datetime, bool]], delays: tuple[int, ...]) -> list[tuple]:
    """One row per window and delay from (published, arrived, kept)."""
    held = Counter(brute.window_start(pt) for pt, _, kept in arrivals if kept)
    out = []
    for window, n in held.items():
        for delay in delays:
            closed = min((at for pt, at, _ in arrivals if pt >= window + HOUR + timedelta(seconds=delay)), default=None)
            late = [at for pt, at, kept in arrivals if kept and brute.window_start(pt) == window and closed and at > closed]
            out.append((window, delay, n, len(late)))
    return out


@pytest.mark.parametrize("sf", SETS)
def test_window_lateness(spark, sf):
    arrived, kept = first_arrivals(data_dir(sf)), brute.kept(data_dir(sf))
    arrivals = [(pt, arrived[mid], mid in kept) for mid, (pt, _) in brute.messages(data_dir(sf)).items() if mid in arrived]
    rows = spark_rows(deliveries.window_lateness(spark, data_dir(sf)))
    assert_same_rows(rows, sorted(dropped(arrivals, deliveries.DELAYS)))
    assert any(r[3] for r in rows)


def test_lateness_with_other_delays_and_a_gap_in_the_feed(spark):
    """Messages made up for the test, with hours without any, delays above the window's length, and equal times."""
    t = datetime(2026, 3, 2, 7)
    minutes = [(1, 1, True), (59, 300, True), (60, 60, False), (61, 61, True), (65, 500, True), (250, 251, False), (251, 500, True),
               (260, 300, True), (500, 500, True), (30, 500, True)]
    arrivals = [(t + timedelta(minutes=a), t + timedelta(minutes=b), kept) for a, b, kept in minutes]
    frame = spark.createDataFrame(arrivals, "publish_time timestamp, arrived timestamp, kept boolean")
    for delays in [(0,), (7, 7200, 3600)]:
        assert_same_rows(spark_rows(deliveries.dropped_by_delay(frame, delays)), sorted(dropped(arrivals, delays)))


@pytest.mark.parametrize("sf", SETS)
def test_subscription_backlog(spark, sf):
    arrived = first_arrivals(data_dir(sf))
    messages = [(pt, arrived.get(mid)) for mid, (pt, _) in brute.messages(data_dir(sf)).items()]
    minutes = sorted({brute.window_start(t, 60) for m in messages for t in m if t is not None})
    pending: list[tuple] = []
    upcoming = sorted(messages, key=lambda m: m[0])
    expected = []
    for minute in minutes:
        end = minute + MINUTE
        while upcoming and upcoming[0][0] < end:
            pending.append(upcoming.pop(0))
        pending = [m for m in pending if m[1] is None or m[1] >= end]
        oldest = min((pt for pt, _ in pending), default=None)
        expected.append((minute, len(pending), oldest and (end - oldest) / timedelta(seconds=1)))
    assert_same_rows(spark_rows(deliveries.subscription_backlog(spark, data_dir(sf))), expected)
