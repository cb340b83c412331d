"""Record-level queries: decoding, rejects, status filters, stamping, export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import decode as D
from ridepulse.operators import records as R
from ridepulse.operators import windows as W
from ridepulse.plans.feed import decoded, distinct_messages, kept_records
from ridepulse.sinks.tables import append
from ridepulse.sources import messages as M

REJECT_COLUMNS = ("message_id", "publish_time", "subscription", "data", "reason", "missing_field")
EXPORT_COLUMNS = ("message_id", "publish_time") + D.PAYLOAD_COLUMNS


def decode_messages(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Typed ride records of every accepted message, all statuses."""
    return distinct_messages(D.accepted(decoded(spark, folder, subscription)))


def quarantine_rejects(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Every message that fails validation, with its bytes, reason and first missing key."""
    return distinct_messages(D.rejected(decoded(spark, folder, subscription)))


def reject_not_json(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Envelopes whose payload is not one JSON object."""
    rejects = quarantine_rejects(spark, folder, subscription)
    return rejects.where(F.col("reason") == D.NOT_JSON).select(*M.ENVELOPE_COLUMNS)


def reject_missing_field(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """JSON objects lacking a required key, naming the first one missing."""
    rejects = quarantine_rejects(spark, folder, subscription)
    return rejects.where(F.col("reason") == D.MISSING_FIELD).select(
        "message_id", "publish_time", "data", "missing_field"
    )


def filter_status(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Accepted records whose status is exactly pickup or dropoff."""
    return kept_records(spark, folder, subscription).select(*D.RECORD_COLUMNS)


def filter_pickups(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Accepted pickup records, whatever their passenger count."""
    return R.filter_pickups(kept_records(spark, folder, subscription)).select(*D.RECORD_COLUMNS)


def stamp_processed(spark: SparkSession, folder: str, clock: datetime | str | None = None,
                    subscription: str = M.LIVE) -> DataFrame:
    """Archive rows: kept records stamped with the processing time (whole seconds)."""
    return R.stamp_processed(kept_records(spark, folder, subscription), clock)


def tumbling_window(spark: SparkSession, folder: str, window_seconds: int = 3600,
                    subscription: str = M.LIVE) -> DataFrame:
    """Kept records with the bounds of their publish-time window."""
    kept = kept_records(spark, folder, subscription,
                        ("message_id", "publish_time", "ride_id", "ride_status", "passenger_count"))
    return W.tumbling_window(kept, window_seconds).select(
        "message_id", "ride_id", "ride_status", "passenger_count", "window_start", "window_end"
    )


def export_rows(decoded_messages: DataFrame) -> DataFrame:
    """One column per payload field for every message that is a JSON object."""
    return decoded_messages.where("is_object").select(*EXPORT_COLUMNS)


def dead_letters(decoded_messages: DataFrame) -> DataFrame:
    """Envelopes whose payload could not be read as a JSON object."""
    return decoded_messages.where(~F.col("is_object")).select(*M.ENVELOPE_COLUMNS)


def raw_feed_export(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Exploration rows of every readable message, all statuses, keys may be missing."""
    return distinct_messages(export_rows(decoded(spark, folder, subscription)))


def export_feed(spark: SparkSession, folder: str, table: str, dead_letter: str,
                subscription: str = M.LIVE) -> None:
    """Write the exploration table and the dead-letter output (Parquet, append).

    Each output decodes the feed on its own: a second parse costs less than
    materialising the whole decoded feed with its payload bytes in between.
    """
    distinct_messages(export_rows(decoded(spark, folder, subscription))).write.mode("append").parquet(table)
    distinct_messages(dead_letters(decoded(spark, folder, subscription))).write.mode("append").parquet(dead_letter)


def write_rejects(spark: SparkSession, folder: str, quarantine: str, subscription: str = M.LIVE) -> None:
    """Append every rejected message, with reason and missing key, to an
    existing quarantine table."""
    append(quarantine_rejects(spark, folder, subscription), quarantine)


def skip_backlog(spark: SparkSession, folder: str, start_at: datetime | str,
                 subscription: str = M.LIVE) -> DataFrame:
    """Messages published at or after ``start_at``, one per message (batch read)."""
    env = M.of_subscription(M.read_messages(spark, folder), subscription)
    return distinct_messages(M.skip_backlog(env, start_at))
