"""Trips and what follows from them, against plain Python over every stored message."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ridepulse.plans import trips
from ridepulse.sinks.tables import create_table
from tests import brute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]
HOUR = timedelta(hours=1)


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def trip_rows(folder: str) -> list[tuple]:
    rides = defaultdict(list)
    for mid, (pt, verdict, _, rec, obj) in brute.decoded(folder).items():
        if verdict is None and rec["ride_id"] is not None:
            rides[rec["ride_id"]].append((pt, mid, rec, obj))
    out = []
    for ride, messages in rides.items():
        messages.sort(key=lambda m: m[:2])
        up, down = (next((m for m in messages if m[2]["ride_status"] == s), None) for s in ("pickup", "dropoff"))

        def place(m) -> tuple:
            return (None, None, None) if m is None else (m[2]["timestamp"], brute.as_double(m[3].get("latitude")), brute.as_double(m[3].get("longitude")))

        (t0, *_), (t1, *_) = place(up), place(down)
        out.append((ride, *place(up), *place(down), None if t0 is None or t1 is None else (t1 - t0) / timedelta(seconds=1),
                    up and up[2]["passenger_count"], brute.as_double(down[3].get("meter_reading")) if down else None, len(messages)))
    return out


@pytest.mark.parametrize("sf", SETS)
def test_trip_table_is_written(spark, scratch, sf):
    create_table(spark, f"{scratch}/trips", trips.TRIPS_SCHEMA)
    trips.write_trips(spark, data_dir(sf), f"{scratch}/trips")
    assert_same_rows(ordered(spark_rows(spark.read.parquet(f"{scratch}/trips"))), ordered(
        [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in trip_rows(data_dir(sf))]))


@pytest.mark.parametrize("sf", SETS)
def test_trip_flows(spark, sf):
    flows = defaultdict(list)
    for r in trip_rows(data_dir(sf)):
        places = (r[2], r[3], r[5], r[6])
        if all(v is not None and abs(v) <= limit for v, limit in zip(places, (90, 180, 90, 180))):
            flows[tuple(math.floor(v * 100.0) for v in places)].append(r)
    expected = []
    for cells, rows in flows.items():
        people, times = [r[8] for r in rows if r[8] is not None], [r[7] for r in rows if r[7] is not None]
        expected.append((*cells, len(rows), sum(people) if people else None, sum(times) / len(times) if times else None))
    assert expected
    assert_same_rows(ordered(spark_rows(trips.trip_flows(spark, data_dir(sf)))), ordered(expected))


def peak_rows(rides: list[tuple[datetime, datetime, int | None]]) -> list[tuple]:
    rides = [r for r in rides if r[0] and r[1] and r[0] < r[1]]
    changes = sorted({t for r in rides for t in r[:2]})
    level = {t: (sum(a <= t < b for a, b, _ in rides), sum(n or 0 for a, b, n in rides if a <= t < b)) for t in changes}
    out = []
    for hour in {brute.window_start(t) for t in changes}:
        instants = [t for t in changes if hour <= t < hour + HOUR]
        levels = [level[t] for t in instants]
        if instants[0] > hour:  # what was under way when the hour began
            levels.append((sum(a <= hour < b for a, b, _ in rides), sum(n or 0 for a, b, n in rides if a <= hour < b)))
        out.append((hour, max(x for x, _ in levels), max(n for _, n in levels)))
    return out


@pytest.mark.parametrize("sf", SETS)
def test_fleet_peaks(spark, sf):
    expected = peak_rows([(r[1], r[4], r[8]) for r in trip_rows(data_dir(sf))])
    assert_same_rows(ordered(spark_rows(trips.fleet_peaks(spark, data_dir(sf)))), ordered(expected))


def test_peaks_of_long_and_touching_rides(spark):
    """Rides made up for the test: one over several hours, one that ends as another begins, some that end on the hour."""
    t = datetime(2026, 3, 2, 7)
    minutes = [(10, 200, 3), (20, 30, None), (30, 40, 2), (50, 60, 4), (45, 60, -9), (60, 61, 1), (130, 130, 5), (140, 120, 5), (180, 200, 1)]
    rides = [(t + timedelta(minutes=a), t + timedelta(minutes=b), n) for a, b, n in minutes]
    frame = spark.createDataFrame(rides, "pickup_time timestamp, dropoff_time timestamp, passenger_count long")
    assert_same_rows(ordered(spark_rows(trips.peaks(frame))), ordered(peak_rows(rides)))


@pytest.mark.parametrize("stretch", [10_000, 7])
@pytest.mark.parametrize("sf", SETS)
def test_track_gaps(spark, monkeypatch, sf, stretch):
    monkeypatch.setattr(trips, "STRETCH", stretch)
    points = defaultdict(lambda: defaultdict(list))
    for pt, _, _, rec, obj in brute.decoded(data_dir(sf)).values():
        idx = brute.as_int(obj.get("point_idx")) if obj is not None else None
        if idx is not None and idx >= 0 and rec["ride_id"] is not None:
            points[rec["ride_id"]][idx].append(pt)
    expected = []
    for ride, received in points.items():
        numbers = sorted(received)
        expected += [(ride, a, b, b - a - 1, min(received[a]), min(received[b])) for a, b in zip(numbers, numbers[1:]) if b > a + 1]
    found = spark_rows(trips.track_gaps(spark, data_dir(sf)))
    assert expected
    assert_same_rows(ordered(found), ordered(expected))
    lost = Counter()
    for ride, _, _, missing, *_ in found:
        lost[ride] += missing
    assert all(lost[ride] + len(received) == max(received) - min(received) + 1 for ride, received in points.items())
