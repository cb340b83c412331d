"""The ride job: streaming window aggregates, the record archive, rejects and
the per-ride lookup, each a checkpointed Structured Streaming query.

Aggregates query
    envelopes -> watermark on publish time -> decode -> keep exactly
    ``pickup``/``dropoff`` -> tumbling window on publish time -> one row of
    state per window and message, so redelivered copies count once.  A record
    delivered late still counts while its window is open.  A window's rows
    are emitted once, in the micro-batch where the watermark passes its end,
    and ``foreachBatch`` rolls them up to one row per window and status and
    appends them, exactly once, to ``status_counts`` and (pickups) to
    ``passenger_counts``.  Records for closed windows are left out; the
    query's progress reports their number as ``numRowsDroppedByWatermark``.
    With a ``late_records`` target they are written there instead, each once
    (see `ridepulse.streaming.closing`).
    The watermark advances with every message of the subscription, enroute
    and rejected ones included, because the decode ends in a metrics node
    that keeps the status filter above it.

Records query
    envelopes -> decode -> rejects with their bytes, kept records without ->
    one per message, however late; each micro-batch appends the rejects
    (with reason and missing key) to the quarantine table and, when
    archiving, the kept records stamped with the processing time to
    ``filtered_records``.

Only decoded rows that are written or counted are shuffled or held in state,
never the payloads of other messages.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridepulse.operators import decode as D
from ridepulse.operators import windows as W
from ridepulse.operators.records import PICKUP, filter_status, is_kept, processing_stamp
from ridepulse.sinks.tables import append_once, create_table, read_rows, table_schema
from ridepulse.streaming.closing import keyed_state, settle_messages
from ridepulse.streaming.options import JobOptions, pin
from ridepulse.streaming.source import deliver_once, envelope_stream, of_feed


@dataclass(frozen=True)
class Targets:
    """Tables the job appends to; each must exist before launch."""

    status_counts: str
    passenger_counts: str
    rejects: str | None = None
    filtered_records: str | None = None
    duplicate_log: str | None = None
    late_records: str | None = None


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def decoded_stream(spark: SparkSession, source: str | DataFrame, options: JobOptions, fmt: str = "parquet",
                   event_time: bool = False) -> DataFrame:
    """The subscription's messages with verdict and fields, copies included."""
    stream = of_feed(envelope_stream(spark, source, fmt, options.max_files_per_trigger), options.subscription, options.start_at)
    if event_time:
        stream = stream.withWatermark("publish_time", f"{float(options.delay_seconds)} seconds")
    return D.decode(stream)


def window_messages(spark: SparkSession, source: str | DataFrame, options: JobOptions, fmt: str = "parquet") -> DataFrame:
    """The stateful aggregate: kept messages of each window, each once, emitted
    when the window has closed."""
    kept = filter_status(D.accepted(decoded_stream(spark, source, options, fmt, event_time=True)))
    first = F.first(F.struct("publish_time", "passenger_count")).alias("copy")  # copies are equal
    grouped = W.with_window(kept, options.window_seconds).groupBy(W.WINDOW, "ride_status", "ride_id", "message_id").agg(first)
    return grouped.select(W.WINDOW, "ride_status", "ride_id", "message_id", "copy.*")


def settled_messages(spark: SparkSession, source: str | DataFrame, options: JobOptions, fmt: str = "parquet") -> DataFrame:
    """As `window_messages`, with messages for closed windows too, marked ``late``."""
    kept = filter_status(D.accepted(decoded_stream(spark, source, options, fmt, event_time=True)))
    return settle_messages(kept, options.window_seconds, options.redelivery_seconds)


def _target_schemas(spark: SparkSession, *paths: str | None) -> dict:
    """Schemas of the targets, read once at launch; fails if one is missing."""
    return {path: table_schema(spark, path) for path in paths if path is not None}


def start_aggregates(spark: SparkSession, source: str | DataFrame, checkpoint: str, targets: Targets,
                     options: JobOptions, available_now: bool = False,
                     interval: str = "30 seconds", fmt: str = "parquet") -> StreamingQuery:
    """Start the aggregates query; targets must exist."""
    schemas = _target_schemas(spark, targets.status_counts, targets.passenger_counts, targets.duplicate_log, targets.late_records)
    options = pin(spark, checkpoint, options)
    messages = (settled_messages if targets.late_records else window_messages)(spark, source, options, fmt)
    sink = f"{options.job_id}-windows"

    def write(batch: DataFrame, batch_id: int) -> None:
        if not targets.late_records:
            write_counts(batch, batch_id)
            return
        batch = batch.persist()
        try:
            late = batch.where("late").select("*", *W.bounds())
            append_once(late, targets.late_records, sink, batch_id, schemas[targets.late_records])
            write_counts(batch.where("not late"), batch_id)
        finally:
            batch.unpersist()

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch closes a handful of windows: one file per table and
        # batch keeps the tables free of small files.
        closed = W.count_windows(batch, options.deduplicate).coalesce(1).persist()
        try:
            if closed.isEmpty():
                return
            append_once(closed, targets.status_counts, sink, batch_id, schemas[targets.status_counts])
            append_once(closed.where(F.col("ride_status") == F.lit(PICKUP)), targets.passenger_counts,
                        sink, batch_id, schemas[targets.passenger_counts])
            if targets.duplicate_log:
                append_once(closed, targets.duplicate_log, sink, batch_id, schemas[targets.duplicate_log])
        finally:
            closed.unpersist()

    writer = messages.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{checkpoint}/windows"
    ).queryName(f"ride_windows_{options.job_id}")
    with keyed_state(spark) if targets.late_records else contextlib.nullcontext():
        return _trigger(writer, available_now, interval).start()


def start_records(spark: SparkSession, source: str | DataFrame, checkpoint: str, targets: Targets,
                  options: JobOptions, available_now: bool = False,
                  interval: str = "30 seconds", fmt: str = "parquet") -> StreamingQuery:
    """Start the records query: rejects always, the archive when asked."""
    archive = targets.filtered_records if options.archive else None
    schemas = _target_schemas(spark, targets.rejects, archive)
    options = pin(spark, checkpoint, options)
    decoded = decoded_stream(spark, source, options, fmt)
    wanted = decoded.where(~F.col("accepted") | is_kept()) if archive else decoded.where(~F.col("accepted"))
    narrow = wanted.select(*D.RECORD_COLUMNS, "subscription", "accepted", "reason", "missing_field",
                           F.when(~F.col("accepted"), F.col("data")).alias("data"))
    once = deliver_once(narrow, options.redelivery_seconds)
    sink = f"{options.job_id}-records"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if targets.rejects:
                append_once(D.rejected(rows), targets.rejects, sink, batch_id, schemas[targets.rejects])
            if archive:
                kept = filter_status(D.accepted(rows))
                append_once(kept.withColumn("processed", processing_stamp()), archive, sink, batch_id,
                            schemas[archive])
        finally:
            rows.unpersist()

    writer = once.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{checkpoint}/records"
    ).queryName(f"ride_records_{options.job_id}")
    return _trigger(writer, available_now, interval).start()


def run_job(spark: SparkSession, source: str | DataFrame, checkpoint: str, targets: Targets,
            options: JobOptions, fmt: str = "parquet") -> dict:
    """Run the job over everything available now and wait for it to finish.

    Returns the last progress of each query (rows dropped by the watermark,
    decode counters, batch durations).
    """
    queries = [start_aggregates(spark, source, checkpoint, targets, options, True, fmt=fmt)]
    if targets.rejects or (options.archive and targets.filtered_records):
        queries.append(start_records(spark, source, checkpoint, targets, options, True, fmt=fmt))
    await_all(*queries)
    return {q.name: q.lastProgress for q in queries}


def window_outcomes(spark: SparkSession, targets: Targets) -> DataFrame:
    """Per window and status, the ``messages`` that arrived: those in the ``count`` and those set aside as ``late``.

    For a job without deduplication, whose tables hold nothing else.
    """
    keys = ["ride_status", "window_start", "window_end"]
    counted = read_rows(spark, targets.status_counts).select(*keys, "count", F.lit(0).cast("long").alias("late"))
    late = read_rows(spark, targets.late_records).select(*keys, F.lit(0).cast("long").alias("count"), F.lit(1).cast("long").alias("late"))
    both = counted.union(late).groupBy(*keys).agg(F.sum("count").alias("count"), F.sum("late").alias("late"))
    return both.select(*keys, (F.col("count") + F.col("late")).alias("messages"), "count", "late")


# ------------------------------------------------------------------ lookups
RIDE_EVENTS_SCHEMA = ("ride_id string, ride_status string, first_message_id long, first_publish_time timestamp, "
                      "timestamp timestamp, passenger_count long, copies long, last_publish_time timestamp")


def summarise_events(records: DataFrame) -> DataFrame:
    """One row per ride and status of these records: the first record, the number and the last time."""
    return merge_events(records.select(
        "ride_id", "ride_status", F.col("message_id").alias("first_message_id"), F.col("publish_time").alias("first_publish_time"),
        "timestamp", "passenger_count", F.lit(1).cast("bigint").alias("copies"), F.col("publish_time").alias("last_publish_time")))


def merge_events(summaries: DataFrame) -> DataFrame:
    """One row per ride and status from any number of summaries: the earliest record, copies added up."""
    first = F.min(F.struct("first_publish_time", "first_message_id", "timestamp", "passenger_count")).alias("first")
    merged = summaries.groupBy("ride_id", "ride_status").agg(
        first, F.sum("copies").cast("bigint").alias("copies"), F.max("last_publish_time").alias("last_publish_time"))
    return merged.select("ride_id", "ride_status", "first.first_message_id", "first.first_publish_time", "first.timestamp",
                         "first.passenger_count", "copies", "last_publish_time")


def ride_events(spark: SparkSession, lookup: str) -> DataFrame:
    """The lookup table: first-seen pickup and dropoff of each ride, merged from
    the appended summaries."""
    return merge_events(read_rows(spark, lookup))


def compact_ride_events(spark: SparkSession, lookup: str, compacted: str) -> None:
    """Write the lookup table to a new one with one row per ride and status.  A
    job can go on appending to it."""
    create_table(spark, compacted, RIDE_EVENTS_SCHEMA)
    append_once(ride_events(spark, lookup), compacted, "compacted", 0)


def start_ride_lookup(spark: SparkSession, source: str | DataFrame, checkpoint: str, lookup: str,
                      options: JobOptions, available_now: bool = False,
                      interval: str = "30 seconds", fmt: str = "parquet") -> StreamingQuery:
    """Append each micro-batch's summaries to the lookup table, which must exist."""
    schema = table_schema(spark, lookup)
    options = pin(spark, checkpoint, options)
    kept = decoded_stream(spark, source, options, fmt).where("accepted").where(is_kept()).select("subscription", *D.RECORD_COLUMNS)
    once = deliver_once(kept, options.redelivery_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_once(summarise_events(batch), lookup, f"{options.job_id}-lookup", batch_id, schema)

    writer = once.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{checkpoint}/lookup"
    ).queryName(f"ride_lookup_{options.job_id}")
    return _trigger(writer, available_now, interval).start()


# --------------------------------------------------------------- streams to files
def start_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval: str = "30 seconds") -> StreamingQuery:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "compression", "zstd").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_ride_groups(spark: SparkSession, source: str | DataFrame, checkpoint: str, target: str, options: JobOptions,
                      available_now: bool = False, interval: str = "30 seconds", fmt: str = "parquet") -> StreamingQuery:
    """Append each ride's first pickup or dropoff record per window, with its
    number of records, when the window closes."""
    schema = table_schema(spark, target)
    options = pin(spark, checkpoint, options)

    def write(batch: DataFrame, batch_id: int) -> None:
        groups = W.ride_groups(batch).select("*", *W.bounds())
        append_once(groups, target, f"{options.job_id}-groups", batch_id, schema)

    writer = window_messages(spark, source, options, fmt).writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{checkpoint}/groups"
    ).queryName(f"ride_groups_{options.job_id}")
    return _trigger(writer, available_now, interval).start()


def messages_stream(spark: SparkSession, source: str | DataFrame, options: JobOptions, fmt: str = "parquet") -> DataFrame:
    """The subscription's envelopes as a stream, each message once, backlog skipped."""
    stream = envelope_stream(spark, source, fmt, options.max_files_per_trigger)
    return deliver_once(of_feed(stream, options.subscription, options.start_at), options.redelivery_seconds)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for bounded (available-now) queries; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
