"""Message queries against the brute-force versions, on stored data sets
with copies, nulls, repeated keys and malformed payloads."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridepulse.plans import profile, records, windows
from tests import brute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("dedup", [False, True])
def test_status_counts(spark, sf, dedup):
    folder = data_dir(sf)
    df = windows.status_counts(spark, folder, deduplicate=dedup)
    assert_same_rows(_sorted(spark_rows(df)), _sorted(brute.status_counts(folder, dedup)))


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("dedup", [False, True])
def test_passenger_sum(spark, sf, dedup):
    folder = data_dir(sf)
    df = windows.passenger_sum(spark, folder, deduplicate=dedup)
    assert_same_rows(_sorted(spark_rows(df)), _sorted(brute.passenger_sum(folder, dedup)))


@pytest.mark.parametrize("sf", SETS)
def test_decode_messages(spark, sf):
    folder = data_dir(sf)
    df = records.decode_messages(spark, folder)
    expected = [
        (mid, pt, rec["ride_id"], rec["timestamp"], rec["ride_status"], rec["passenger_count"])
        for mid, (pt, verdict, _, rec, _) in brute.decoded(folder).items() if verdict is None
    ]
    assert_same_rows(_sorted(spark_rows(df)), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_quarantine_rejects(spark, sf):
    folder = data_dir(sf)
    df = records.quarantine_rejects(spark, folder).select("message_id", "publish_time", "reason", "missing_field")
    assert_same_rows(_sorted(spark_rows(df)), _sorted(brute.rejects(folder)))


@pytest.mark.parametrize("sf", SETS)
def test_every_message_is_decoded_or_rejected_once(spark, sf):
    folder = data_dir(sf)
    ok = records.decode_messages(spark, folder).select("message_id")
    bad = records.quarantine_rejects(spark, folder).select("message_id")
    assert ok.join(bad, "message_id").count() == 0
    assert ok.count() + bad.count() == len(brute.messages(folder))


@pytest.mark.parametrize("sf", SETS)
def test_duplicates_dropped_law(spark, sf):
    folder = data_dir(sf)
    df = windows.duplicates_dropped(spark, folder)
    assert df.where(F.col("raw") != F.col("distinct") + F.col("dropped")).count() == 0
    raw = {(r[0], r[1]): r[2] for r in [(x[2], x[0], x[1]) for x in brute.status_counts(folder, False)]}
    distinct = {(r[2], r[0]): r[1] for r in brute.status_counts(folder, True)}
    for row in df.collect():
        assert row["raw"] == raw[(row["window_start"], row["ride_status"])]
        assert row["distinct"] == distinct[(row["window_start"], row["ride_status"])]


@pytest.mark.parametrize("sf", SETS)
def test_dedup_across_windows(spark, sf):
    folder = data_dir(sf)
    df = windows.dedup_across_windows(spark, folder)
    assert_same_rows(_sorted(spark_rows(df)), _sorted(brute.dedup_across_windows(folder)))


@pytest.mark.parametrize("sf", SETS)
def test_approx_dedup_counts_bounds(spark, sf):
    folder = data_dir(sf)
    approx = {(r["window_start"], r["ride_status"]): r["count"]
              for r in windows.approx_dedup_counts(spark, folder).collect()}
    exact = {(r[2], r[0]): r[1] for r in brute.status_counts(folder, True)}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert int(0.99 * n) <= approx[key] <= n


@pytest.mark.parametrize("sf", SETS)
def test_approx_distinct_rides_error(spark, sf):
    folder = data_dir(sf)
    per_window = {}
    for mid, (pt, verdict, _, rec, _) in brute.decoded(folder).items():
        if verdict is None and rec["ride_id"] is not None:
            per_window.setdefault(brute.window_start(pt), set()).add(rec["ride_id"])
    got = {r["window_start"]: r["rides_estimate"] for r in profile.approx_distinct_rides(spark, folder).collect()}
    assert got.keys() == per_window.keys()
    for ws, ids in per_window.items():
        n = len(ids)
        assert abs(got[ws] - n) <= (1 if n <= 100 else 0.05 * n)


@pytest.mark.parametrize("sf", SETS)
def test_message_accounting_law(spark, sf):
    folder = data_dir(sf)
    df = profile.message_accounting(spark, folder)
    assert df.where(F.col("messages") != F.col("rejected") + F.col("filtered_out") + F.col("kept")).count() == 0
    assert df.agg(F.sum("messages")).first()[0] == len(brute.messages(folder))


@pytest.mark.parametrize("sf", SETS)
def test_stream_profile_shares_sum_to_one(spark, sf):
    df = profile.stream_profile(spark, data_dir(sf))
    sums = df.groupBy("window_start").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


@pytest.mark.parametrize("sf", SETS)
def test_publish_lag_summary(spark, sf):
    folder = data_dir(sf)
    lags = {}
    for mid, (pt, rec) in brute.kept(folder).items():
        if rec["timestamp"] is not None:
            lags.setdefault(brute.window_start(pt), []).append((pt - rec["timestamp"]) / timedelta(seconds=1))

    def pct(values, p):
        values = sorted(values)
        pos = p * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    expected = [(ws, len(v), min(v), max(v), pct(v, 0.5), pct(v, 0.99)) for ws, v in lags.items()]
    assert_same_rows(_sorted(spark_rows(profile.publish_lag_summary(spark, folder))), _sorted(expected))
