"""Checks over the launch log of the streaming job (``job_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.timecols import instant, window_start
from ridepulse.operators import decode as D
from ridepulse.operators.joins import interval_join
from ridepulse.operators.records import is_kept
from ridepulse.sources import messages as M
from ridepulse.sources.tables import read_table

RUNS = "job_runs"
STATUS_COUNTS = "status_counts"
ARCHIVE = "filtered_records"


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of launches reading one subscription during overlapping periods."""
    runs = read_table(spark, folder, RUNS).select("run_id", "subscription", "started_at", "stopped_at")
    end_of_time = instant("9999-12-31T00:00:00Z")
    a = runs.alias("a")
    b = runs.alias("b")
    start = F.greatest(F.col("a.started_at"), F.col("b.started_at"))
    stop = F.least(F.col("a.stopped_at"), F.col("b.stopped_at"))
    pairs = a.join(
        b,
        (F.col("a.subscription") == F.col("b.subscription"))
        & (F.col("a.run_id") < F.col("b.run_id"))
        & (F.col("a.started_at") < F.coalesce(F.col("b.stopped_at"), end_of_time))
        & (F.col("b.started_at") < F.coalesce(F.col("a.stopped_at"), end_of_time)),
    )
    return pairs.where(stop.isNull() | (start < stop)).select(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
        F.col("a.subscription").alias("subscription"),
        start.alias("overlap_start"), stop.alias("overlap_end"),
    )


def purge_gaps(runs: DataFrame) -> DataFrame:
    """For each launch with purge: the span from the latest stop of an earlier
    launch on its subscription (NULL: from the beginning) up to its start."""
    purged = runs.where(F.col("purge")).select("run_id", "subscription", "started_at")
    earlier = runs.select(
        F.col("subscription").alias("e_subscription"),
        F.col("started_at").alias("e_started_at"),
        F.col("stopped_at").alias("e_stopped_at"),
    )
    joined = purged.join(
        earlier,
        (F.col("subscription") == F.col("e_subscription")) & (F.col("e_started_at") < F.col("started_at")),
        "left",
    )
    return joined.groupBy("run_id", "subscription", "started_at").agg(
        F.max("e_stopped_at").alias("gap_start")
    ).select("run_id", "subscription", "gap_start", F.col("started_at").alias("gap_end"))


def purged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """For each launch with purge, the messages its purge discarded, and how many
    of them were kept pickups or dropoffs."""
    runs = read_table(spark, folder, RUNS)
    gaps = purge_gaps(runs)
    env = M.read_messages(spark, folder)
    in_gap = interval_join(
        env, gaps, time="publish_time", start="gap_start", end="gap_end",
        keys=[("subscription", "subscription")], carry=["run_id"],
    )
    dec = D.decode(in_gap)
    verdicts = dec.select(
        "run_id", "subscription", "message_id", (F.col("accepted") & is_kept()).alias("kept")
    ).distinct()
    counts = verdicts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("kept").alias("kept")
    )
    return gaps.join(counts, "run_id", "left").select(
        "run_id", "gap_start", "gap_end",
        F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.col("kept"), F.lit(0)).alias("kept"),
    )


def stored_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Windows a stopped launch should have written to ``status_counts`` but did not."""
    stored = read_table(spark, folder, STATUS_COUNTS)
    horizon = stored.agg(F.max("window_end")).scalar()
    runs = read_table(spark, folder, RUNS).where(
        F.col("stopped_at").isNotNull() & (F.col("started_at") < horizon)
    )
    width = F.col("window_seconds") * F.lit(1_000_000)
    first = F.unix_micros("started_at") + F.pmod(-F.unix_micros("started_at"), width)
    last = F.unix_micros("stopped_at") - F.pmod(F.unix_micros("stopped_at"), width) - width
    expected = runs.where(last >= first).select(
        "run_id", "window_seconds",
        F.explode(F.sequence(first, last, width)).alias("_start"),
    ).select(
        "run_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.col("window_seconds") * 1_000_000).alias("window_end"),
    )
    written = stored.select("window_start", "window_end").distinct()
    return expected.join(written, ["window_start", "window_end"], "left_anti").select(
        "run_id", "window_start", "window_end"
    )


def archive_gaps(spark: SparkSession, folder: str, window_seconds: int = 3600) -> DataFrame:
    """Windows inside an archiving launch in which no archive row was processed.

    A launch with ``raw_messages`` archives every kept record as it arrives,
    so a whole window without archive rows while it ran points at an outage
    (or a feed with no pickups or dropoffs at all).  A launch still running
    is taken to last until the latest archive row.
    """
    archive = read_table(spark, folder, ARCHIVE)
    last = archive.agg(F.max("processed")).scalar()
    runs = read_table(spark, folder, RUNS).where(F.col("raw_messages")).select(
        "run_id", "started_at", F.coalesce(F.col("stopped_at"), last).alias("until"))
    width = int(window_seconds) * 1_000_000
    first = F.unix_micros("started_at") + F.pmod(-F.unix_micros("started_at"), F.lit(width))
    final = F.unix_micros("until") - F.pmod(F.unix_micros("until"), F.lit(width)) - F.lit(width)
    expected = runs.where(final >= first).select(
        "run_id", F.explode(F.sequence(first, final, F.lit(width))).alias("_start")
    ).select(
        "run_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(width)).alias("window_end"),
    )
    written = archive.select(window_start(F.col("processed"), window_seconds).alias("window_start")).distinct()
    return expected.join(written, "window_start", "left_anti").select("run_id", "window_start", "window_end")
