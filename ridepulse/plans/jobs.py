"""Batch runs of the ride job: the backfill over stored messages."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import decode as D
from ridepulse.operators import windows as W
from ridepulse.operators.lineage import materialize
from ridepulse.operators.records import PICKUP, filter_status, is_kept
from ridepulse.plans.feed import decoded, distinct_messages
from ridepulse.sinks.tables import append_once, table_schema
from ridepulse.sources.messages import LIVE


def backfill(spark: SparkSession, folder: str, status_target: str, passenger_target: str,
             rejects_target: str | None = None, window_seconds: int = 3600,
             deduplicate: bool = True, subscription: str = LIVE, run_id: str | None = None) -> None:
    """Run the job's logic in batch over every stored message of a subscription
    and append its aggregates (and rejects) to existing target tables.

    Give a run that may be repeated after a failure its ``run_id``: tables that
    it has already written are then left as they are.

    The result equals the streaming job's, because both use the same
    decode, filter, window and group steps; batch needs no watermark.
    """
    sink = f"backfill-{run_id or uuid.uuid4().hex}"
    for path in (status_target, passenger_target, rejects_target):
        if path is not None:
            table_schema(spark, path)
    # Decode once into narrow rows of kept records and rejects (with payload
    # bytes), materialised so that both results read the same parse.
    dec = decoded(spark, folder, subscription).where(~F.col("accepted") | is_kept())
    narrow = materialize(dec.select(
        *D.RECORD_COLUMNS, "subscription", "accepted", "reason", "missing_field",
        F.when(~F.col("accepted"), F.col("data")).alias("data"),
    ))
    if rejects_target is not None:
        append_once(distinct_messages(D.rejected(narrow)), rejects_target, sink, 0)
    kept = distinct_messages(filter_status(D.accepted(narrow)))
    counts = W.window_counts(kept, deduplicate, window_seconds).persist()
    try:
        append_once(counts.select("ride_status", "count", "window_start", "window_end"), status_target, sink, 0)
        append_once(counts.where(F.col("ride_status") == F.lit(PICKUP)).select(
            "sum_passengers", "window_start", "window_end"), passenger_target, sink, 0)
    finally:
        counts.unpersist()
