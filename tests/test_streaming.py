"""Golden windows in batch and as a replayed stream, restarts, late rows,
sinks and the lookup merge.

All messages below are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import io
import json
import os
import pickle
import uuid
from datetime import datetime, timezone

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ridepulse.operators import windows as W
from ridepulse.plans.feed import kept_records
from ridepulse.sinks import tables as T
from ridepulse.sources.messages import ENVELOPE_SCHEMA
from ridepulse.streaming import job as J
from ridepulse.streaming.closing import Settling
from ridepulse.streaming.options import JobOptions, pin


def at(hms: str) -> datetime:
    return datetime.fromisoformat(f"2020-01-21T{hms}")


# message_id, publish time, ride id, status, passengers, payload time if different
GOLDEN = [
    (1, "07:00:00", "a", "pickup", 2, None),
    (2, "07:05:00", "a", "enroute", 2, None),
    (3, "07:10:00", "b", "pickup", 3, None),
    (4, "07:20:00", "a", "pickup", 5, None),
    (5, "07:30:00", "a", "dropoff", 2, None),
    (6, "07:31:00", "a", "dropoff", 2, None),
    (7, "07:40:00", "c", "Pickup", 4, None),
    (8, "07:59:59.999999", "d", "pickup", 1, None),
    (9, "08:00:00", "a", "pickup", 2, None),
    (10, "08:00:02", "e", "pickup", 6, "07:59:58"),
    (11, "09:15:00", "b", "dropoff", 3, None),
    (12, "11:00:30", "z", "enroute", 1, None),
    (13, "07:45:00", "f", "pickup", 1, None),
]

# window start, status: count, count with dedup, dropped, passengers, passengers with dedup
EXPECTED = {
    ("07:00:00", "pickup"): (4, 3, 1, 11, 6),
    ("07:00:00", "dropoff"): (2, 1, 1, None, None),
    ("08:00:00", "pickup"): (2, 2, 0, 8, 8),
    ("09:00:00", "dropoff"): (1, 1, 0, None, None),
}


def envelope(row):
    mid, pt, ride, status, pc, payload_time = row
    payload = {"ride_id": ride, "point_idx": 1, "latitude": 40.7, "longitude": -73.9,
               "timestamp": f"2020-01-21T{payload_time or pt}Z", "meter_reading": 1.0,
               "meter_increment": 0.1, "ride_status": status, "passenger_count": pc}
    return (mid, at(pt), "rides-live", json.dumps(payload).encode())


def golden_frame(spark, ids):
    return spark.createDataFrame([envelope(r) for r in GOLDEN if r[0] in ids], ENVELOPE_SCHEMA)


@pytest.mark.parametrize("dedup", [False, True])
def test_golden_windows_batch(spark, dedup):
    env = golden_frame(spark, range(1, 13))
    got = {(r["window_start"].strftime("%H:%M:%S"), r["ride_status"]): r
           for r in W.window_counts(kept_records(env), dedup).collect()}
    assert set(got) == set(EXPECTED)
    for key, (raw, distinct, dropped, pax, pax_dedup) in EXPECTED.items():
        row = got[key]
        assert row["count"] == (distinct if dedup else raw)
        assert row["sum_passengers"] == (pax_dedup if dedup else pax)
        if dedup:
            assert (row["raw"], row["distinct"], row["dropped"]) == (raw, distinct, dropped)


class Landing:
    """A landing folder receiving files in order, one file per call."""

    def __init__(self, spark, root):
        self.spark, self.path, self.n = spark, os.path.join(root, "landing"), 0
        os.makedirs(self.path)

    def land(self, ids):
        tmp = os.path.join(self.path, f"_tmp{uuid.uuid4().hex}")
        golden_frame(self.spark, ids).coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                self.n += 1
                target = os.path.join(self.path, f"part-{self.n:03d}.parquet")
                os.rename(os.path.join(tmp, name), target)
                os.utime(target, (1_600_000_000 + self.n, 1_600_000_000 + self.n))


def make_targets(spark, root) -> J.Targets:
    targets = J.Targets(
        status_counts=os.path.join(root, "status_counts"),
        passenger_counts=os.path.join(root, "passenger_counts"),
        rejects=os.path.join(root, "rejects"),
        filtered_records=os.path.join(root, "filtered_records"),
        duplicate_log=os.path.join(root, "duplicate_log"),
    )
    T.create_table(spark, targets.status_counts, T.STATUS_COUNTS_SCHEMA)
    T.create_table(spark, targets.passenger_counts, T.PASSENGER_COUNTS_SCHEMA)
    T.create_table(spark, targets.rejects, T.REJECTS_SCHEMA)
    T.create_table(spark, targets.filtered_records, T.FILTERED_RECORDS_SCHEMA)
    T.create_table(spark, targets.duplicate_log, T.DUPLICATE_LOG_SCHEMA)
    return targets


def status_rows(spark, targets):
    return sorted((r["window_start"].strftime("%H:%M:%S"), r["ride_status"], r["count"])
                  for r in T.read_rows(spark, targets.status_counts).collect())


def run_aggregates(spark, landing, checkpoint, targets, options):
    q = J.start_aggregates(spark, landing.path, checkpoint, targets, options, available_now=True)
    J.await_all(q)
    return q


def test_replay_closes_each_window_once(spark, scratch):
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    checkpoint = os.path.join(scratch, "checkpoint")
    options = JobOptions(deduplicate=True, delay_seconds=20, max_files_per_trigger=1)

    landing.land({1, 2, 3})
    run_aggregates(spark, landing, checkpoint, targets, options)
    assert status_rows(spark, targets) == []

    landing.land({4, 5, 6, 7, 8})
    landing.land({9, 10, 11})
    run_aggregates(spark, landing, checkpoint, targets, options)
    assert status_rows(spark, targets) == [("07:00:00", "dropoff", 1), ("07:00:00", "pickup", 3),
                                           ("08:00:00", "pickup", 2)]

    landing.land({12})
    run_aggregates(spark, landing, checkpoint, targets, options)
    assert status_rows(spark, targets)[-1] == ("09:00:00", "dropoff", 1)

    landing.land({13})
    q = run_aggregates(spark, landing, checkpoint, targets, options)
    assert len(status_rows(spark, targets)) == 4
    dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
    assert dropped == 1

    passengers = sorted((r["window_start"].strftime("%H:%M:%S"), r["sum_passengers"])
                        for r in T.read_rows(spark, targets.passenger_counts).collect())
    assert passengers == [("07:00:00", 6), ("08:00:00", 8)]
    log = {(r["window_start"].strftime("%H:%M:%S"), r["ride_status"]): (r["raw"], r["distinct"], r["dropped"])
           for r in T.read_rows(spark, targets.duplicate_log).collect()}
    assert log[("07:00:00", "pickup")] == (4, 3, 1)


def test_enroute_messages_advance_event_time(spark, scratch):
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    checkpoint = os.path.join(scratch, "checkpoint")
    options = JobOptions(deduplicate=False, max_files_per_trigger=1)
    landing.land(set(range(1, 12)))
    landing.land({12})
    run_aggregates(spark, landing, checkpoint, targets, options)
    assert ("09:00:00", "dropoff", 1) in status_rows(spark, targets)


def test_records_query_archives_kept_rows_and_rejects(spark, scratch):
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    options = JobOptions(archive=True, max_files_per_trigger=1)
    landing.land(set(range(1, 13)))
    start = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    J.await_all(J.start_records(spark, landing.path, os.path.join(scratch, "cp"), targets, options, True))
    archive = T.read_rows(spark, targets.filtered_records)
    assert archive.count() == 9
    assert archive.where(F.col("processed") < F.lit(start)).count() == 0


def test_missing_target_fails(spark, scratch):
    targets = J.Targets(status_counts=os.path.join(scratch, "absent"),
                        passenger_counts=os.path.join(scratch, "absent2"))
    with pytest.raises(T.TableMissing):
        J.start_aggregates(spark, scratch, os.path.join(scratch, "cp"), targets, JobOptions())


def test_append_once_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "status_counts")
    T.create_table(spark, path, T.STATUS_COUNTS_SCHEMA)
    rows = spark.createDataFrame([("pickup", 3, at("07:00:00"), at("08:00:00"))], T.STATUS_COUNTS_SCHEMA)
    for batch in (7, 7, 8):
        T.append_once(rows, path, "job", batch)
    assert T.read_rows(spark, path).count() == 2


def test_tables_take_any_path_that_spark_takes(spark, scratch):
    path = f"file:{scratch}/status_counts"
    T.create_table(spark, path, T.STATUS_COUNTS_SCHEMA)
    rows = spark.createDataFrame([("pickup", 3, at("07:00:00"), at("08:00:00"))], T.STATUS_COUNTS_SCHEMA)
    rows.write.mode("append").parquet(path)
    T.append_once(rows, path, "job", 0)
    assert T.read_rows(spark, path).count() == 2
    assert pin(spark, f"file:{scratch}/cp", JobOptions()).job_id == pin(spark, f"{scratch}/cp", JobOptions()).job_id


def test_options_are_pinned_to_the_checkpoint(spark, scratch):
    first = pin(spark, scratch, JobOptions(deduplicate=True, start_at="2026-03-02 00:00:07"))
    again = pin(spark, scratch, JobOptions(deduplicate=True, start_at="2026-03-03 10:00:00"))
    assert again.start_at == "2026-03-02 00:00:07"
    assert again.job_id == first.job_id
    with pytest.raises(ValueError):
        pin(spark, scratch, JobOptions(deduplicate=False))


def test_ride_lookup_merges_appended_summaries(spark, scratch):
    landing = Landing(spark, scratch)
    path = os.path.join(scratch, "lookup")
    T.create_table(spark, path, J.RIDE_EVENTS_SCHEMA)
    options = JobOptions(max_files_per_trigger=1)
    for ids in ({4, 5}, {1, 4, 6}, {3}):
        landing.land(ids)
    J.await_all(J.start_ride_lookup(spark, landing.path, os.path.join(scratch, "cp"), path, options, True))
    rows = {(r.ride_id, r.ride_status): r for r in J.ride_events(spark, path).collect()}
    first = rows["a", "pickup"]
    assert (first.first_message_id, first.passenger_count, first.copies, first.last_publish_time) == (1, 2, 2, at("07:20:00"))
    assert rows["a", "dropoff"].copies == 2 and rows["b", "pickup"].copies == 1
    compacted = os.path.join(scratch, "compacted")
    J.compact_ride_events(spark, path, compacted)
    assert {(r.ride_id, r.ride_status): r for r in T.read_rows(spark, compacted).collect()} == rows


def test_late_messages_count_while_their_window_is_open(spark, scratch):
    """Kept record 3 and a reject arrive minutes late, and record 1 arrives
    again; record 13 is for a window that has closed."""
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    options = JobOptions(deduplicate=False, archive=True, max_files_per_trigger=1)
    landing.land({1, 4, 5, 6})
    reject = spark.createDataFrame([(50, at("07:02:00"), "rides-live", b"made up, not JSON")], ENVELOPE_SCHEMA)
    reject.coalesce(1).write.parquet(os.path.join(scratch, "late"))
    landing.land({3, 1})
    late = next(f for f in os.listdir(os.path.join(scratch, "late")) if f.endswith(".parquet"))
    os.rename(os.path.join(scratch, "late", late), os.path.join(landing.path, "part-900.parquet"))
    os.utime(os.path.join(landing.path, "part-900.parquet"), (1_600_000_100, 1_600_000_100))
    for n, ids in enumerate(({11, 12}, {13})):
        landing.n = 900 + n
        landing.land(ids)
        os.utime(os.path.join(landing.path, f"part-{901 + n}.parquet"), (1_600_000_200 + n, 1_600_000_200 + n))
        query = run_aggregates(spark, landing, os.path.join(scratch, "cp"), targets, options)
    assert status_rows(spark, targets) == [("07:00:00", "dropoff", 2), ("07:00:00", "pickup", 3), ("09:00:00", "dropoff", 1)]
    assert sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"]) == 1
    J.await_all(J.start_records(spark, landing.path, os.path.join(scratch, "cp"), targets, options, True))
    assert [r.message_id for r in T.read_rows(spark, targets.rejects).collect()] == [50]
    assert T.read_rows(spark, targets.filtered_records).count() == 7


def test_messages_for_closed_windows_are_set_aside(spark, scratch):
    """Records 13 and 10 come after their windows have closed, 13 twice; copies of counted records are not late."""
    landing = Landing(spark, scratch)
    late = os.path.join(scratch, "tables", "late_records")
    targets = dataclasses.replace(make_targets(spark, os.path.join(scratch, "tables")), late_records=late)
    T.create_table(spark, late, T.LATE_RECORDS_SCHEMA)
    for ids in ({1, 3, 4}, {1, 5, 6, 8, 9}, {11}, {12, 13, 1}, {13, 10, 9}):
        landing.land(ids)
        run_aggregates(spark, landing, os.path.join(scratch, "cp"), targets, JobOptions(max_files_per_trigger=1))
    assert status_rows(spark, targets) == [("07:00:00", "dropoff", 2), ("07:00:00", "pickup", 4),
                                           ("08:00:00", "pickup", 1), ("09:00:00", "dropoff", 1)]
    assert sorted((r.message_id, r.ride_id, r.passenger_count) for r in T.read_rows(spark, late).collect()) == [(10, "e", 6), (13, "f", 1)]
    outcomes = {(r.window_start.hour, r.ride_status): (r.messages, r["count"], r.late) for r in J.window_outcomes(spark, targets).collect()}
    assert outcomes == {(7, "dropoff"): (2, 2, 0), (7, "pickup"): (5, 4, 1), (8, "pickup"): (2, 1, 1), (9, "dropoff"): (1, 1, 0)}


def test_late_messages_are_set_aside_in_a_session_with_the_default_state_store(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    previous = spark.conf.get(setting)
    landing = Landing(spark, scratch)
    late = os.path.join(scratch, "tables", "late_records")
    targets = dataclasses.replace(make_targets(spark, os.path.join(scratch, "tables")), late_records=late)
    T.create_table(spark, late, T.LATE_RECORDS_SCHEMA)
    spark.conf.set(setting, default)
    try:
        for ids in ({1, 4}, {12}, {13}):
            landing.land(ids)
            run_aggregates(spark, landing, os.path.join(scratch, "cp"), targets, JobOptions(max_files_per_trigger=1))
        assert spark.conf.get(setting) == default
    finally:
        spark.conf.set(setting, previous)
    assert status_rows(spark, targets) == [("07:00:00", "pickup", 2)]
    assert [r.message_id for r in T.read_rows(spark, late).collect()] == [13]


def test_late_messages_are_set_aside_by_workers_without_the_package():
    class Worker(pickle.Unpickler):
        def find_class(self, module, name):
            if module.split(".")[0] == "ridepulse":
                raise ModuleNotFoundError(module)
            return super().find_class(module, name)

    assert Worker(io.BytesIO(cloudpickle.dumps(Settling(1000)))).load().remember_ms == 1000


def test_streamed_files_are_compressed_with_zstd(spark, scratch):
    landing = Landing(spark, scratch)
    landing.land({1, 2, 3})
    out = os.path.join(scratch, "messages")
    J.await_all(J.start_to_files(J.messages_stream(spark, landing.path, JobOptions()), out, os.path.join(scratch, "cp")))
    written = spark.read.parquet(out)
    assert written.count() == 3 and all(f.endswith(".zstd.parquet") for f in written.inputFiles())


def test_job_reads_a_streaming_frame(spark, scratch):
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    landing.land(set(range(1, 13)))
    feed = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(landing.path).selectExpr("data", "subscription", "publish_time", "message_id", "1 as offset")
    J.await_all(J.start_aggregates(spark, feed, os.path.join(scratch, "cp"), targets, JobOptions(deduplicate=True), True))
    assert ("07:00:00", "pickup", 3) in status_rows(spark, targets)


def test_command_line_launch(spark, scratch):
    from ridepulse.streaming import cli

    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    landing.land(set(range(1, 13)))
    cli.main([
        "--source", landing.path, "--checkpoint", os.path.join(scratch, "cp"),
        "--status-counts", targets.status_counts, "--passenger-counts", targets.passenger_counts,
        "--rejects", targets.rejects, "--archive", targets.filtered_records,
        "--deduplicate", "--available-now",
    ])
    assert status_rows(spark, targets) == [("07:00:00", "dropoff", 1), ("07:00:00", "pickup", 3),
                                           ("08:00:00", "pickup", 2), ("09:00:00", "dropoff", 1)]
    assert T.read_rows(spark, targets.filtered_records).count() == 9


def test_append_once_replaces_an_unfinished_attempt(spark, scratch):
    """A batch that crashed after some of its files were written has each row once after its replay."""
    path = os.path.join(scratch, "status_counts")
    T.create_table(spark, path, T.STATUS_COUNTS_SCHEMA)
    rows = spark.createDataFrame([("pickup", n, at("07:00:00"), at("08:00:00")) for n in range(6)],
                                 T.STATUS_COUNTS_SCHEMA).repartition(3)
    T.append_once(rows, path, "job", 5)
    folder = os.path.join(path, "job-5")
    os.remove(os.path.join(folder, "_SUCCESS"))
    os.remove(os.path.join(folder, next(f for f in os.listdir(folder) if f.endswith(".parquet"))))
    T.append_once(rows, path, "job", 5)
    assert sorted(r["count"] for r in T.read_rows(spark, path).collect()) == list(range(6))


def test_run_job_processes_what_has_landed(spark, scratch):
    landing = Landing(spark, scratch)
    targets = make_targets(spark, os.path.join(scratch, "tables"))
    landing.land(set(range(1, 13)))
    progress = J.run_job(spark, landing.path, os.path.join(scratch, "cp"), targets,
                         JobOptions(deduplicate=False, archive=True, max_files_per_trigger=1))
    assert len(progress) == 2
    assert status_rows(spark, targets) == [("07:00:00", "dropoff", 2), ("07:00:00", "pickup", 4),
                                           ("08:00:00", "pickup", 2), ("09:00:00", "dropoff", 1)]
    assert T.read_rows(spark, targets.rejects).count() == 0
    assert T.read_rows(spark, targets.filtered_records).count() == 9


@pytest.mark.parametrize("dedup", [False, True])
def test_window_counts_ignore_row_order_and_partitioning(spark, dedup):
    env = golden_frame(spark, range(1, 14))
    baseline = sorted(map(tuple, W.window_counts(kept_records(env), dedup).collect()))
    for parts in (1, 5):
        shuffled = env.orderBy(F.rand(parts)).repartition(parts)
        assert sorted(map(tuple, W.window_counts(kept_records(shuffled), dedup).collect())) == baseline
