"""Window aggregates of the ride job over the stored feed, run as batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.timecols import utc_day
from ridepulse.operators import windows as W
from ridepulse.operators.records import DROPOFF, filter_pickups
from ridepulse.plans.feed import decoded, distinct_messages, kept_records
from ridepulse.sources.messages import LIVE

STATUS_COUNT_COLUMNS = ("ride_status", "count", "window_start", "window_end")
PASSENGER_COLUMNS = ("sum_passengers", "window_start", "window_end")


def _counted(spark: SparkSession, folder: str, subscription: str, deduplicate: bool) -> DataFrame:
    """Kept records with just the columns window counts read."""
    columns = ("message_id", "publish_time", "ride_status", "passenger_count")
    return kept_records(spark, folder, subscription, columns + (("ride_id",) if deduplicate else ()))


def status_counts(spark: SparkSession, folder: str, window_seconds: int = 3600,
                  deduplicate: bool = False, subscription: str = LIVE) -> DataFrame:
    """Kept records (or rides) per window and status; no rows for empty statuses."""
    counts = W.window_counts(_counted(spark, folder, subscription, deduplicate), deduplicate, window_seconds)
    return counts.select(*STATUS_COUNT_COLUMNS)


def status_counts_dedup(spark: SparkSession, folder: str, window_seconds: int = 3600,
                        subscription: str = LIVE) -> DataFrame:
    """Distinct rides per window and status."""
    return status_counts(spark, folder, window_seconds, True, subscription)


def passenger_sum(spark: SparkSession, folder: str, window_seconds: int = 3600,
                  deduplicate: bool = False, subscription: str = LIVE) -> DataFrame:
    """Passengers over each window's pickups; windows without pickups have no row."""
    pickups = filter_pickups(_counted(spark, folder, subscription, deduplicate))
    counts = W.window_counts(pickups, deduplicate, window_seconds)
    return counts.select(*PASSENGER_COLUMNS)


def passenger_sum_dedup(spark: SparkSession, folder: str, window_seconds: int = 3600,
                        subscription: str = LIVE) -> DataFrame:
    """Passengers per window, each ride's first pickup record supplying the count."""
    return passenger_sum(spark, folder, window_seconds, True, subscription)


def duplicates_dropped(spark: SparkSession, folder: str, window_seconds: int = 3600,
                       subscription: str = LIVE) -> DataFrame:
    """Per window and status: kept records, distinct rides and the difference."""
    counts = W.window_counts(_counted(spark, folder, subscription, True), True, window_seconds)
    return counts.select("window_start", "window_end", "ride_status", "raw", "distinct", "dropped")


def grouped_field_totals(spark: SparkSession, folder: str, key: str = "passenger_count", field: str = "meter_reading",
                         status: str = DROPOFF, deduplicate: bool = False, window_seconds: int = 3600,
                         subscription: str = LIVE) -> DataFrame:
    """Per window and value of one payload field, the messages of a status and their total of another field.

    By default, fares by number of passengers.  Values group by their text, and
    nulls are a group.  Deduplicated, a ride counts once per window and value, with
    its first message.
    """
    rows = decoded(spark, folder, subscription).where(F.col("accepted") & (F.col("ride_status") == status)).select(
        "message_id", "publish_time", "ride_id", F.col(key).cast("string").alias("group"), F.col(field).try_cast("double").alias("value"))
    totals = W.aggregate_windows(W.with_window(distinct_messages(rows), window_seconds), "group", "value", deduplicate)
    return totals.select("window_start", "window_end", "group", "count", "total")


def hourly_ride_summary(spark: SparkSession, folder: str, deduplicate: bool = True,
                        window_seconds: int = 3600, subscription: str = LIVE) -> DataFrame:
    """Per window: trips started, trips ended and passengers carried, side by side."""
    counts = W.window_counts(_counted(spark, folder, subscription, deduplicate), deduplicate, window_seconds)
    pickup = F.col("ride_status") == F.lit("pickup")
    dropoff = F.col("ride_status") == F.lit("dropoff")
    return counts.groupBy("window_start", "window_end").agg(
        F.coalesce(F.sum(F.when(pickup, F.col("count"))), F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce(F.sum(F.when(dropoff, F.col("count"))), F.lit(0)).cast("bigint").alias("dropoffs"),
        F.sum(F.when(pickup, F.col("sum_passengers"))).cast("bigint").alias("passengers"),
    )


def daily_ride_summary(spark: SparkSession, folder: str, subscription: str = LIVE) -> DataFrame:
    """Per UTC day: the deduplicated hourly figures summed, and the hours with rows."""
    hourly = hourly_ride_summary(spark, folder, True, 3600, subscription)
    day = utc_day(F.col("window_start")).alias("day")
    return hourly.groupBy(day).agg(
        F.sum("pickups").cast("bigint").alias("pickups"),
        F.sum("dropoffs").cast("bigint").alias("dropoffs"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("hours"),
    )


def _by_payload_time(spark: SparkSession, folder: str, grace_seconds: float,
                     window_seconds: int, subscription: str) -> DataFrame:
    """Kept records in windows of their payload time; ``late`` ones were published after the grace period."""
    kept = kept_records(spark, folder, subscription).where(F.col("timestamp").isNotNull())
    deadline = F.col(f"{W.WINDOW}.end") + F.make_dt_interval(secs=F.lit(float(grace_seconds)))
    return W.with_window(kept, window_seconds, time="timestamp").withColumn("late", F.col("publish_time") >= deadline)


def _event_time_groups(records: DataFrame) -> DataFrame:
    """Rides per payload-time window and status, late records excluded."""
    return W.ride_groups(records.where(~F.col("late")), order=("timestamp", "publish_time", "message_id"))


def event_time_window_counts(spark: SparkSession, folder: str, grace_seconds: float = 20,
                             window_seconds: int = 3600, subscription: str = LIVE,
                             dropped: Observation | None = None) -> DataFrame:
    """Rides per payload-time window and status, counting records published no
    later than the grace period after the window ends.

    The number of records dropped as late is reported as ``late_records`` of
    the observation ``dropped`` once the result has been read; without one, it
    goes to the session's query listeners.
    """
    records = _by_payload_time(spark, folder, grace_seconds, window_seconds, subscription).observe(
        dropped or "event_time_window_counts", F.count_if("late").alias("late_records"))
    counts = _event_time_groups(records).groupBy(W.WINDOW, "ride_status").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("ride_status", "count", *W.bounds())


def event_time_late_records(spark: SparkSession, folder: str, grace_seconds: float = 20,
                            window_seconds: int = 3600, subscription: str = LIVE) -> DataFrame:
    """Per payload-time window and status, the kept records dropped as late."""
    late = _by_payload_time(spark, folder, grace_seconds, window_seconds, subscription).where("late")
    counts = late.groupBy(W.WINDOW, "ride_status").agg(F.count(F.lit(1)).alias("late_records"))
    return counts.select(*W.bounds(), "ride_status", "late_records")


def event_time_passenger_sum(spark: SparkSession, folder: str, grace_seconds: float = 20,
                             window_seconds: int = 3600, subscription: str = LIVE) -> DataFrame:
    """Passengers of the first pickup record of each ride per payload-time window."""
    groups = _event_time_groups(_by_payload_time(spark, folder, grace_seconds, window_seconds, subscription))
    pickups = groups.where(F.col("ride_status") == F.lit("pickup"))
    sums = pickups.groupBy(W.WINDOW).agg(F.sum("passenger_count").cast("bigint").alias("sum_passengers"))
    return sums.select("sum_passengers", *W.bounds())


def duplicate_groups(spark: SparkSession, folder: str, window_seconds: int = 3600,
                     subscription: str = LIVE) -> DataFrame:
    """Groups that deduplication collapses (two or more records), flagging those
    whose copies disagree on passengers."""
    kept = kept_records(spark, folder, subscription,
                        ("message_id", "publish_time", "ride_status", "ride_id", "passenger_count"))
    windowed = W.with_window(kept, window_seconds)
    first = F.min(F.struct("publish_time", "message_id"))["message_id"]
    groups = windowed.groupBy(W.WINDOW, "ride_status", "ride_id").agg(
        F.count(F.lit(1)).alias("copies"),
        first.alias("first_message_id"),
        F.count_distinct("passenger_count").alias("passenger_values"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("window.start").alias("window_start"), "ride_status", "ride_id", "copies",
        "first_message_id", "passenger_values",
        (F.col("passenger_values") > 1).alias("conflicting"),
    )


def approx_dedup_counts(spark: SparkSession, folder: str, window_seconds: int = 3600,
                        subscription: str = LIVE) -> DataFrame:
    """Rides per window and status, remembering each ride by a 64-bit fingerprint
    instead of its id text.

    A fingerprint collision can only make a new ride look already seen, so
    the count never exceeds the exact one; with 64-bit fingerprints the
    shortfall is negligible.  The set of fingerprints is several times
    smaller than the set of ids, which is what bounds streaming state.
    """
    kept = kept_records(spark, folder, subscription, ("message_id", "publish_time", "ride_status", "ride_id"))
    prints = W.with_window(kept, window_seconds).select(
        W.WINDOW, "ride_status", F.xxhash64("ride_id").alias("ride_print")
    )
    counts = prints.groupBy(W.WINDOW, "ride_status").agg(F.count_distinct("ride_print").alias("count"))
    return counts.select("ride_status", "count", *W.bounds())


def dedup_across_windows(spark: SparkSession, folder: str, horizon_seconds: int = 3600,
                         window_seconds: int = 3600, subscription: str = LIVE) -> DataFrame:
    """Per publish window and status: records that are not repeats of the same
    ride and status published at most ``horizon`` earlier, and the repeats."""
    kept = kept_records(spark, folder, subscription, ("message_id", "publish_time", "ride_id", "ride_status"))
    counts = W.count_repeats(kept, horizon_seconds, window_seconds).groupBy(W.WINDOW, "ride_status").agg(
        F.sum(F.col("records") - F.col("repeats")).alias("count"), F.sum("repeats").alias("dropped"))
    return counts.where(F.col("count") > 0).select("ride_status", *W.bounds(), "count", "dropped")
