"""Operators against brute force on small made-up rows, including the
paths taken when a side is too large to broadcast."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import joins, quantiles
from ridepulse.operators.batches import BATCH_SIZE, map_batches
from ridepulse.operators.lineage import REMOVE_SHUFFLES, materialize


def percentile(values, p):
    values = sorted(values)
    pos = p * (len(values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(values) - 1)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_percentiles(spark, partitions, monkeypatch):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        # group 0 is hot; group 4 has one value; ties and negatives included
        n = 2000 if g == 0 else (1 if g == 4 else rng.randint(2, 60))
        rows += [(g, float(rng.choice([-1.5, 0.0, 2.25]) if rng.random() < 0.2 else rng.gauss(0, 10)))
                 for _ in range(n)]
    rows.append((3, None))
    df = spark.createDataFrame(rows, "g int, v double")
    for forced in (False, True):
        if forced:
            monkeypatch.setattr(quantiles, "BROADCAST_ROWS", 0)
        got = {r["g"]: r for r in quantiles.exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99},
                                                               partitions).collect()}
        for g in range(5):
            values = [v for k, v in rows if k == g and v is not None]
            assert got[g]["p50"] == pytest.approx(percentile(values, 0.5))
            assert got[g]["p99"] == pytest.approx(percentile(values, 0.99))


def test_interval_join_paths_agree(spark):
    rng = random.Random(3)
    base = datetime(2026, 3, 1)
    events = spark.createDataFrame(
        [(i, rng.choice(["x", "y"]), base + timedelta(minutes=rng.randint(0, 5000))) for i in range(400)],
        "id int, sub string, t timestamp",
    )
    intervals = spark.createDataFrame(
        [(1, "x", None, base + timedelta(hours=10)),
         (2, "x", base + timedelta(hours=20), base + timedelta(hours=50)),
         (3, "y", base + timedelta(hours=30), None),
         (4, "y", base + timedelta(hours=40), base + timedelta(hours=40))],
        "run int, sub string, lo timestamp, hi timestamp",
    )

    def run():
        out = joins.interval_join(events, intervals, "t", "lo", "hi", [("sub", "sub")], ["run"])
        return sorted((r["id"], r["run"]) for r in out.collect())

    broadcast = run()
    bucketed = joins.interval_join(events, intervals, "t", "lo", "hi", [("sub", "sub")], ["run"],
                                   bucket_seconds=3600, broadcast_rows=0)
    assert sorted((r["id"], r["run"]) for r in bucketed.collect()) == broadcast
    ev = events.collect()
    iv = intervals.collect()
    expected = sorted((e["id"], i["run"]) for e in ev for i in iv
                      if e["sub"] == i["sub"] and (i["lo"] is None or e["t"] >= i["lo"])
                      and (i["hi"] is None or e["t"] < i["hi"]))
    assert broadcast == expected


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_stored_steps_leave_no_shuffle_files(spark):
    setting = spark.conf.get(REMOVE_SHUFFLES)
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    stored = materialize(counts)
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)  # Spark removes them in the background
    assert not left
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in counts.collect()} == {(k, 100) for k in range(10)}
    assert spark.conf.get(REMOVE_SHUFFLES) == setting


def test_batches_of_long_rows_are_small(spark):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    before = spark.conf.get(BATCH_SIZE)
    try:
        spark.conf.unset(BATCH_SIZE)
        sizes = [r.bytes for r in map_batches(texts, batch_sizes, "bytes long").collect()]
        assert sum(sizes) >= 6000 * 4000
        assert max(sizes) < 9_000_000
        spark.conf.set(BATCH_SIZE, "1m")
        assert max(r.bytes for r in map_batches(texts, batch_sizes, "bytes long").collect()) < 1_100_000
    finally:
        spark.conf.set(BATCH_SIZE, before)
