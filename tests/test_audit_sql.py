"""Audit queries over stored tables against their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from ridepulse.plans import audit, audit_sql, deliveries, repair, runs
from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import data_dir

CASES = {
    "audit_passenger_total": (audit.audit_passenger_total, audit_sql.AUDIT_PASSENGER_TOTAL_SQL),
    "latest_passenger_counts": (audit.latest_passenger_counts, audit_sql.LATEST_PASSENGER_COUNTS_SQL),
    "latest_status_counts": (audit.latest_status_counts, audit_sql.LATEST_STATUS_COUNTS_SQL),
    "latest_filtered_records": (audit.latest_filtered_records, audit_sql.LATEST_FILTERED_RECORDS_SQL),
    "audit_reconcile": (audit.audit_reconcile, audit_sql.AUDIT_RECONCILE_SQL),
    "audit_lag": (audit.audit_lag, audit_sql.AUDIT_LAG_SQL),
    "archive_window_counts": (audit.archive_window_counts, audit_sql.ARCHIVE_WINDOW_COUNTS_SQL),
    "archive_duplicate_rides": (audit.archive_duplicate_rides, audit_sql.ARCHIVE_DUPLICATE_RIDES_SQL),
    "stored_window_duplicates": (audit.stored_window_duplicates, audit_sql.STORED_WINDOW_DUPLICATES_SQL),
    "overlapping_runs": (runs.overlapping_runs, audit_sql.OVERLAPPING_RUNS_SQL),
    "stored_window_gaps": (runs.stored_window_gaps, audit_sql.STORED_WINDOW_GAPS_SQL),
    "audit_duplicates": (audit.audit_duplicates, audit_sql.AUDIT_DUPLICATES_SQL),
    "archive_gaps": (runs.archive_gaps, audit_sql.ARCHIVE_GAPS_SQL),
    "repaired_status_counts": (repair.repaired_status_counts, repair.REPAIRED_STATUS_COUNTS_SQL),
    "subscription_backlog": (deliveries.subscription_backlog, deliveries.SUBSCRIPTION_BACKLOG_SQL),
}
TABLES = ("filtered_records", "status_counts", "passenger_counts", "job_runs", "ride_messages", "message_deliveries")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    query, sql = CASES[name]
    folder = data_dir(sf)
    df = query(spark, folder)
    expected = duck(folder, sql)
    expected.columns = list(df.columns)
    assert_same_rows(spark_rows(df), rows_of(expected.astype(object).where(expected.notna(), None),
                                             list(df.columns)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconcile_brute_force(spark, sf):
    from datetime import timedelta, timezone

    import pandas as pd
    import pyarrow.parquet as pq

    from tests.brute import window_start

    folder = data_dir(sf)

    def naive(t):
        return None if t is None else t.astimezone(timezone.utc).replace(tzinfo=None)

    stored = {}
    for r in pq.read_table(f"{folder}/status_counts.parquet").to_pylist():
        stored.setdefault((naive(r["window_start"]), naive(r["window_end"]), r["ride_status"]), []).append(r["count"])
    archive = [(r["ride_id"], naive(r["timestamp"]), r["ride_status"])
               for r in pq.read_table(f"{folder}/filtered_records.parquet").to_pylist() if r["timestamp"] is not None]
    keys = set(stored)
    for ride, ts, status in archive:
        ws = window_start(ts)
        keys.add((ws, ws + timedelta(hours=1), status))
    expected = []
    for ws, we, status in keys:
        rows = [ride for ride, ts, s in archive if s == status and ws <= ts < we]
        counts = stored.get((ws, we, status), [])
        n = len(counts)
        lo, hi = (min(counts), max(counts)) if counts else (None, None)
        raw, distinct = len(rows), len(set(rows))
        verdict = ("missing_stored" if n == 0 else "missing_archive" if raw == 0 else "repeated" if n > 1
                   else "match" if lo in (raw, distinct) else "mismatch")
        expected.append((ws, we, status, n, lo, hi, raw, distinct, verdict))
    frame = pd.DataFrame(expected, dtype=object)
    assert_same_rows(spark_rows(audit.audit_reconcile(spark, folder)), rows_of(frame, list(range(9))))
