"""More message queries against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ridepulse.plans import profile, records, runs, windows
from ridepulse.sources.messages import ENVELOPE_SCHEMA
from ridepulse.sources.tables import table_path
from tests import brute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]
HOUR = timedelta(hours=1)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("sf", SETS)
def test_event_time_window_counts(spark, sf):
    folder = data_dir(sf)
    expected = [(s, len(v), ws, ws + HOUR) for (ws, s), v in brute.event_time_counts(folder).items()]
    got = spark_rows(windows.event_time_window_counts(spark, folder))
    assert_same_rows(_sorted(got), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_event_time_passenger_sum(spark, sf):
    folder = data_dir(sf)
    expected = []
    for (ws, s), recs in brute.event_time_counts(folder, pickups_only=True).items():
        values = [r["passenger_count"] for r in recs if r["passenger_count"] is not None]
        expected.append((sum(values) if values else None, ws, ws + HOUR))
    got = spark_rows(windows.event_time_passenger_sum(spark, folder))
    assert_same_rows(_sorted(got), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_hourly_and_daily(spark, sf):
    folder = data_dir(sf)
    hourly = brute.hourly(folder)
    assert_same_rows(_sorted(spark_rows(windows.hourly_ride_summary(spark, folder))), _sorted(hourly))
    days = defaultdict(list)
    for ws, _, p, d, pax in hourly:
        days[ws.date()].append((p, d, pax))
    expected = []
    for day, rows in days.items():
        pax = [r[2] for r in rows if r[2] is not None]
        expected.append((day, sum(r[0] for r in rows), sum(r[1] for r in rows), sum(pax) if pax else None,
                         len(rows)))
    assert_same_rows(_sorted(spark_rows(windows.daily_ride_summary(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_duplicate_groups(spark, sf):
    folder = data_dir(sf)
    groups = defaultdict(list)
    for mid, (pt, rec) in brute.kept(folder).items():
        groups[(brute.window_start(pt), rec["ride_status"], rec["ride_id"])].append((pt, mid, rec))
    expected = []
    for (ws, s, ride), recs in groups.items():
        if len(recs) >= 2:
            first = min(recs, key=lambda r: (r[0], r[1]))[1]
            values = len({r[2]["passenger_count"] for r in recs if r[2]["passenger_count"] is not None})
            expected.append((ws, s, ride, len(recs), first, values, values > 1))
    assert_same_rows(_sorted(spark_rows(windows.duplicate_groups(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_reject_summary_and_accounting(spark, sf):
    folder = data_dir(sf)
    dec = brute.verdicts(folder)
    per_window = Counter(brute.window_start(pt) for pt, *_ in dec.values())
    rejects = Counter((brute.window_start(pt), v, m) for pt, v, m, _, _ in dec.values() if v is not None)
    expected = [(ws, v, m, n, n / per_window[ws]) for (ws, v, m), n in rejects.items()]
    assert_same_rows(_sorted(spark_rows(profile.reject_summary(spark, folder))), _sorted(expected))
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for pt, v, m, rec, _ in dec.values():
        row = acc[brute.window_start(pt)]
        row[0] += 1
        if v is not None:
            row[1] += 1
        elif rec["ride_status"] in ("pickup", "dropoff"):
            row[3] += 1
        else:
            row[2] += 1
    expected = [(ws, *v) for ws, v in acc.items()]
    assert_same_rows(_sorted(spark_rows(profile.message_accounting(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_stream_profile(spark, sf):
    folder = data_dir(sf)
    dec = brute.verdicts(folder)
    per_window = Counter(brute.window_start(pt) for pt, *_ in dec.values())
    cells = Counter((brute.window_start(pt), rec["ride_status"] if v is None else None, v is not None)
                    for pt, v, m, rec, _ in dec.values())
    expected = [(ws, ws + HOUR, s, rejected, n, n / per_window[ws], n / 3600.0) for (ws, s, rejected), n in cells.items()]
    assert_same_rows(_sorted(spark_rows(profile.stream_profile(spark, folder))), _sorted(expected))


def test_stream_profile_tells_rejects_from_a_status_of_that_name(spark, scratch):
    """Messages made up for the test: one is not JSON, one ride's status reads "rejected", one has none."""
    at = datetime(2026, 3, 2, 7, 5)
    payload = '{"ride_id": "a", "timestamp": "", "passenger_count": 1, "ride_status": %s}'
    rows = [(i, at, "rides-live", bytearray(d.encode())) for i, d in enumerate(["no", payload % '"rejected"', payload % "null"])]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(table_path(scratch, "ride_messages"))
    found = {(r.status, r.rejected, r.messages) for r in profile.stream_profile(spark, scratch).collect()}
    assert found == {(None, True, 1), ("rejected", False, 1), (None, False, 1)}


@pytest.mark.parametrize("sf", SETS)
def test_reject_examples(spark, sf):
    folder = data_dir(sf)
    data = brute.messages(folder)
    groups = defaultdict(list)
    for mid, pt, reason, missing in brute.rejects(folder):
        groups[brute.window_start(pt), reason, missing, bytes(data[mid][1])].append((pt, mid))
    expected = [(*key, len(seen), min(seen)[1], min(seen)[0], max(seen)[0]) for key, seen in groups.items()]
    assert_same_rows(_sorted(spark_rows(profile.reject_examples(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("options", [{}, {"deduplicate": True}, {"key": "ride_status", "field": "passenger_count", "status": "pickup"}])
@pytest.mark.parametrize("sf", SETS)
def test_grouped_field_totals(spark, sf, options):
    folder = data_dir(sf)
    status = options.get("status", "dropoff")
    groups = defaultdict(list)
    for mid, (pt, v, _, rec, obj) in sorted(brute.decoded(folder).items(), key=lambda m: (m[1][0], m[0])):
        if v is None and rec["ride_status"] == status:
            key = rec[options.get("key", "passenger_count")]
            value = rec["passenger_count"] if "field" in options else brute.as_double(obj.get("meter_reading"))
            groups[brute.window_start(pt), None if key is None else str(key)].append((rec["ride_id"], value))
    expected = []
    for (ws, key), rows in groups.items():
        if options.get("deduplicate"):
            rows = list(dict(reversed(rows)).items())
        values = [v for _, v in rows if v is not None]
        total = float(sum(values)) if values else None
        expected.append((ws, ws + HOUR, key, len(rows), "NaN" if total is not None and math.isnan(total) else total))
    assert_same_rows(_sorted(spark_rows(windows.grouped_field_totals(spark, folder, **options))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_status_values_and_anomalies(spark, sf):
    folder = data_dir(sf)
    dec = [(pt, rec, obj) for pt, v, m, rec, obj in brute.verdicts(folder).values() if v is None]
    odd = defaultdict(list)
    for pt, rec, _ in dec:
        if rec["ride_status"] not in ("pickup", "enroute", "dropoff"):
            odd[rec["ride_status"]].append(pt)
    expected = [(s, len(v), min(v), max(v)) for s, v in odd.items()]
    assert_same_rows(_sorted(spark_rows(profile.status_value_audit(spark, folder))), _sorted(expected))

    def nan(x):
        return isinstance(x, float) and math.isnan(x)

    counts = Counter()
    for pt, rec, obj in dec:
        counts["null_ride_id"] += rec["ride_id"] is None
        counts["null_timestamp"] += rec["timestamp"] is None
        counts["null_passenger_count"] += rec["passenger_count"] is None
        counts["text_passenger_count"] += isinstance(obj["passenger_count"], str) and \
            rec["passenger_count"] is not None
        counts["nan_coordinate"] += nan(obj.get("latitude")) or nan(obj.get("longitude"))
        counts["odd_status"] += rec["ride_status"] not in ("pickup", "enroute", "dropoff")
    expected = [(k, v) for k, v in counts.items() if v > 0]
    assert_same_rows(_sorted(spark_rows(profile.payload_anomalies(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_late_publications(spark, sf):
    folder = data_dir(sf)
    expected = [(mid, rec["ride_id"], rec["ride_status"], rec["timestamp"], pt,
                 (pt - rec["timestamp"]) / timedelta(seconds=1))
                for mid, (pt, rec) in brute.kept(folder).items()
                if rec["timestamp"] is not None and brute.window_start(pt) != brute.window_start(rec["timestamp"])]
    assert_same_rows(_sorted(spark_rows(profile.late_publications(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_hot_rides_and_rate_peaks(spark, sf):
    folder = data_dir(sf)
    dec = [rec for pt, v, m, rec, _ in brute.verdicts(folder).values() if v is None]
    per = defaultdict(lambda: [0, 0, 0])
    for rec in dec:
        if rec["ride_id"] is not None:
            row = per[rec["ride_id"]]
            row[0] += 1
            row[1] += rec["ride_status"] == "pickup"
            row[2] += rec["ride_status"] == "dropoff"
    top = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    expected = [(ride, n, n / len(dec), p, d) for ride, (n, p, d) in top]
    got = spark_rows(profile.hot_rides(spark, folder))
    assert_same_rows(_sorted(got), _sorted(expected))

    minutes = Counter(brute.window_start(pt, 60) for pt, _ in brute.messages(folder).values())
    top = sorted(minutes.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    expected = [(m, n, n / 60.0) for m, n in top]
    assert_same_rows(_sorted(spark_rows(profile.message_rate_peaks(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_raw_feed_export(spark, sf):
    folder = data_dir(sf)

    def num(x):
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return None
        return "NaN" if isinstance(x, float) and math.isnan(x) else float(x)

    expected = []
    for mid, (pt, v, m, rec, obj) in brute.verdicts(folder).items():
        if obj is None:
            continue
        expected.append((mid, pt, rec["ride_id"], brute.as_int(obj.get("point_idx")), num(obj.get("latitude")),
                         num(obj.get("longitude")), rec["timestamp"], num(obj.get("meter_reading")),
                         num(obj.get("meter_increment")), rec["ride_status"], rec["passenger_count"]))
    assert_same_rows(_sorted(spark_rows(records.raw_feed_export(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_purged_messages(spark, sf):
    import pyarrow.parquet as pq

    folder = data_dir(sf)
    runs_rows = pq.read_table(f"{folder}/job_runs.parquet").to_pylist()

    def naive(t):
        return None if t is None else t.replace(tzinfo=None) if t.tzinfo is None else \
            t.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)

    expected = []
    for run in runs_rows:
        if not run["purge"]:
            continue
        start = naive(run["started_at"])
        stops = [naive(r["stopped_at"]) for r in runs_rows
                 if r["subscription"] == run["subscription"] and naive(r["started_at"]) < start
                 and r["stopped_at"] is not None]
        gap_start = max(stops) if stops else None
        dec = brute.verdicts(folder, run["subscription"])
        inside = [(v, rec) for pt, v, m, rec, _ in dec.values()
                  if (gap_start is None or pt >= gap_start) and pt < start]
        kept = sum(1 for v, rec in inside if v is None and rec["ride_status"] in ("pickup", "dropoff"))
        expected.append((run["run_id"], gap_start, start, len(inside), kept))
    assert_same_rows(_sorted(spark_rows(runs.purged_messages(spark, folder))), _sorted(expected))


@pytest.mark.parametrize("sf", SETS)
def test_approx_lag_quantiles_rank_error(spark, sf):
    folder = data_dir(sf)
    lags = defaultdict(list)
    for mid, (pt, rec) in brute.kept(folder).items():
        if rec["timestamp"] is not None:
            lags[brute.window_start(pt)].append((pt - rec["timestamp"]) / timedelta(seconds=1))
    got = {r["window_start"]: r for r in profile.approx_lag_quantiles(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for ws, values in lags.items():
        values.sort()
        n = len(values)
        assert got[ws]["n"] == n
        for column, p in (("median_lag_s", 0.5), ("p99_lag_s", 0.99)):
            value = got[ws][column]
            below = sum(1 for v in values if v < value - 1e-9)
            at_most = sum(1 for v in values if v <= value + 1e-9)
            assert at_most > 0 and below < n
            # some rank occupied by this value lies within 1% of n of the exact rank
            target = p * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1
