"""Batch checks on the stored tables: the archive of kept records
(``filtered_records``) and the appended aggregates (``status_counts``,
``passenger_counts``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.timecols import instant, seconds_between, window_start
from ridepulse.operators import windows as W
from ridepulse.plans.profile import lag_distribution
from ridepulse.sources.tables import read_table

ARCHIVE = "filtered_records"
STATUS_COUNTS = "status_counts"
PASSENGER_COUNTS = "passenger_counts"

DEFAULT_LO = "2026-02-24 07:00:00"
DEFAULT_HI = "2026-02-24 08:00:00"


def _ts(value: datetime | str) -> Column:
    return instant(value)


def distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` where NULL counts as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def audit_passenger_total(spark: SparkSession, folder: str, lo: datetime | str = DEFAULT_LO,
                          hi: datetime | str = DEFAULT_HI) -> DataFrame:
    """Archived pickup passengers with payload time in ``(lo, hi]``, duplicates kept."""
    rows = read_table(spark, folder, ARCHIVE).where(
        (F.col("ride_status") == "pickup") & (F.col("timestamp") > _ts(lo)) & (F.col("timestamp") <= _ts(hi))
    )
    return rows.agg(F.sum("passenger_count").cast("bigint").alias("total_passengers"))


def audit_duplicates(spark: SparkSession, folder: str, now: datetime | str | None = None) -> DataFrame:
    """Distinct against all non-null ride ids of archived dropoffs processed before ``now``."""
    cutoff = F.current_timestamp() if now is None else _ts(now)
    rows = read_table(spark, folder, ARCHIVE).where(
        (F.col("ride_status") == "dropoff") & (F.col("processed") < cutoff)
    )
    return rows.agg(
        F.count_distinct("ride_id").alias("distinct_recno"),
        F.count("ride_id").alias("all_recno"),
    )


def latest_passenger_counts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n stored passenger sums with the latest windows."""
    return read_table(spark, folder, PASSENGER_COUNTS).orderBy(
        F.desc("window_end"), F.desc("window_start"), F.desc_nulls_last("sum_passengers")
    ).limit(n)


def latest_status_counts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n stored status counts with the latest windows."""
    return read_table(spark, folder, STATUS_COUNTS).orderBy(
        F.desc("window_end"), F.desc("window_start"), F.asc("ride_status"), F.desc("count")
    ).limit(n)


def latest_filtered_records(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n most recently processed archive rows."""
    return read_table(spark, folder, ARCHIVE).orderBy(
        F.desc("processed"), F.desc_nulls_last("timestamp"), F.asc_nulls_last("ride_id"),
        F.asc("ride_status"), F.desc_nulls_last("passenger_count"),
    ).limit(n)


def archive_in_windows(archive: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Archive rows with a payload time, placed in windows on that time."""
    return W.with_window(archive.where(F.col("timestamp").isNotNull()), window_seconds, time="timestamp")


def rows_in_windows(archive: DataFrame, windows: DataFrame) -> DataFrame:
    """Archive rows with each stored window of their status that holds their time.

    Time is cut into buckets as long as the window.  An aligned window is one
    bucket and another lies in two, so rows and windows meet by length, bucket
    and status, whatever lengths are stored.
    """
    def bucket(time: Column, length: Column) -> Column:
        return F.floor(F.unix_micros(time) / length).cast("bigint")

    length = F.unix_micros("window_end") - F.unix_micros("window_start")
    last = F.floor((F.unix_micros("window_end") - 1) / F.col("length")).cast("bigint")
    placed = windows.withColumn("length", length).where("length > 0").withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("window_start"), F.col("length")), last)))
    lengths = [r.length for r in placed.select("length").distinct().collect()]  # the window lengths ever launched
    timed = archive.withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<bigint>")))
    inside = (F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") < F.col("window_end"))
    return timed.withColumn("bucket", bucket(F.col("timestamp"), F.col("length"))).join(placed, ["length", "bucket", "ride_status"]).where(inside)


def audit_reconcile(spark: SparkSession, folder: str, window_seconds: int = 3600) -> DataFrame:
    """Stored status counts against counts recomputed from the archive, per
    window and status, with a verdict.

    Every stored window (of any length) is checked against the archive rows
    whose payload time falls in it; hourly windows holding archive rows but
    no stored row are reported as missing from the store.
    """
    keys = ["window_start", "window_end", "ride_status"]
    stored = read_table(spark, folder, STATUS_COUNTS).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("count").alias("stored_min"),
        F.max("count").alias("stored_max"),
    )
    archive = read_table(spark, folder, ARCHIVE).where(F.col("timestamp").isNotNull()).select(
        "ride_id", "timestamp", "ride_status")
    in_stored = rows_in_windows(archive, stored.select(*keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("archive_raw"),
        distinct_with_null("ride_id").alias("archive_distinct"),
    )
    checked = stored.join(in_stored, keys, "left")
    hourly = W.with_window(archive, window_seconds, time="timestamp").groupBy(W.WINDOW, "ride_status").agg(
        F.count(F.lit(1)).alias("archive_raw"),
        distinct_with_null("ride_id").alias("archive_distinct"),
    ).select(*W.bounds(), "ride_status", "archive_raw", "archive_distinct")
    unstored = hourly.join(stored.select(*keys), keys, "left_anti").select(
        *keys, F.lit(0).cast("bigint").alias("stored_rows"), F.lit(None).cast("bigint").alias("stored_min"),
        F.lit(None).cast("bigint").alias("stored_max"), "archive_raw", "archive_distinct",
    )
    joined = checked.unionByName(unstored)
    stored_rows = F.col("stored_rows").cast("bigint")
    raw = F.coalesce(F.col("archive_raw"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("archive_distinct"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(stored_rows == 0, "missing_stored")
        .when(raw == 0, "missing_archive")
        .when(stored_rows > 1, "repeated")
        .when((F.col("stored_min") == raw) | (F.col("stored_min") == distinct), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        *keys, stored_rows.alias("stored_rows"), "stored_min", "stored_max",
        raw.alias("archive_raw"), distinct.alias("archive_distinct"), verdict.alias("verdict"),
    )


def audit_lag(spark: SparkSession, folder: str, window_seconds: int = 3600) -> DataFrame:
    """Per hour of processing, the exact distribution of ``processed - timestamp``."""
    rows = read_table(spark, folder, ARCHIVE).where(F.col("timestamp").isNotNull())
    lags = rows.select(
        window_start(F.col("processed"), window_seconds).alias("window_start"),
        seconds_between(F.col("processed"), F.col("timestamp")).alias("lag_s"),
    )
    return lag_distribution(lags, "window_start")


def archive_window_counts(spark: SparkSession, folder: str, deduplicate: bool = False,
                          window_seconds: int = 3600) -> DataFrame:
    """Hourly status counts and pickup passengers recomputed from the archive by
    payload time, as the manual batch check does.

    With deduplication a ride counts once per window and status, represented
    by its earliest row by ``(processed, timestamp)``, ties going to the
    larger passenger count.
    """
    rows = archive_in_windows(read_table(spark, folder, ARCHIVE), window_seconds)
    if deduplicate:
        pc = F.col("passenger_count")
        order = F.struct(
            F.col("processed"), F.col("timestamp"), pc.isNull().alias("pc_missing"),
            (-pc).alias("pc_desc"), pc.alias("passenger_count"),
        )
        rows = rows.groupBy(W.WINDOW, "ride_status", "ride_id").agg(F.min(order).alias("_first")).select(
            W.WINDOW, "ride_status", F.col("_first.passenger_count").alias("passenger_count")
        )
    pickup = F.col("ride_status") == "pickup"
    counts = rows.groupBy(W.WINDOW, "ride_status").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.when(pickup, F.col("passenger_count"))).cast("bigint").alias("sum_passengers"),
    )
    return counts.select(*W.bounds(), "ride_status", "count", "sum_passengers")


def archive_duplicate_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride events archived more than once, with their spread and exact repeats."""
    rows = read_table(spark, folder, ARCHIVE).where(F.col("ride_id").isNotNull())
    columns = ["ride_id", "timestamp", "ride_status", "passenger_count", "processed"]
    exact = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_event = exact.groupBy("ride_id", "ride_status").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.min("processed").alias("first_processed"),
        F.max("processed").alias("last_processed"),
        F.count_distinct("passenger_count").alias("passenger_values"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_event.where(F.col("rows") > 1).select(
        "ride_id", "ride_status", "rows", "first_processed", "last_processed", "passenger_values",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
    )


def stored_window_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Windows appended more than once to either aggregate table."""
    status = read_table(spark, folder, STATUS_COUNTS).groupBy("window_start", "window_end", "ride_status").agg(
        F.count(F.lit(1)).alias("stored_rows"), distinct_with_null("count").alias("distinct_values")
    ).select(F.lit(STATUS_COUNTS).alias("source"), "window_start", "window_end", "ride_status",
             "stored_rows", "distinct_values")
    passengers = read_table(spark, folder, PASSENGER_COUNTS).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("stored_rows"), distinct_with_null("sum_passengers").alias("distinct_values")
    ).select(F.lit(PASSENGER_COUNTS).alias("source"), "window_start", "window_end",
             F.lit(None).cast("string").alias("ride_status"), "stored_rows", "distinct_values")
    both = status.unionByName(passengers)
    return both.where(F.col("stored_rows") > 1).withColumn(
        "distinct_values", F.col("distinct_values").cast("bigint")
    ).withColumn("identical", F.col("distinct_values") == 1)
