"""Repair the stored aggregates: one row per window, missing hours restored from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.lineage import materialize
from ridepulse.operators.records import PICKUP
from ridepulse.plans.audit import PASSENGER_COUNTS, STATUS_COUNTS, archive_window_counts
from ridepulse.sinks.tables import append
from ridepulse.sources.tables import read_table

#: The repaired status counts, without deduplication, in plain SQL over the stored tables.
REPAIRED_STATUS_COUNTS_SQL = """
WITH stored AS (SELECT window_start, window_end, ride_status, max("count") AS "count", count(*) AS n FROM status_counts GROUP BY ALL),
     archived AS (SELECT time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, ride_status, count(*) AS "count"
                  FROM filtered_records WHERE "timestamp" IS NOT NULL GROUP BY ALL),
     hourly AS (SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ride_status, "count" FROM archived)
SELECT window_start, window_end, ride_status, coalesce(stored."count", hourly."count") AS "count",
       CASE WHEN n = 1 THEN 'stored' WHEN n > 1 THEN 'merged' ELSE 'restored' END AS origin
FROM stored FULL JOIN hourly USING (window_start, window_end, ride_status)
"""


def merge_windows(stored: DataFrame, archived: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per window that is stored or archived: ``value``, and its ``origin``.

    A window stored once keeps its value (``stored``), one stored several times
    takes the greatest (``merged``), and one that is not stored takes the
    archive's (``restored``).  A null gives way to any other stored value.
    """
    once = stored.groupBy(*keys).agg(F.max(value).alias("kept"), F.count(F.lit(1)).alias("rows"))
    both = once.join(archived.select(*keys, F.col(value).alias("found")), keys, "full")
    origin = F.when(F.col("rows") == 1, "stored").when(F.col("rows") > 1, "merged").otherwise("restored")
    return both.select(*keys, F.when(F.col("rows").isNull(), F.col("found")).otherwise(F.col("kept")).alias(value), origin.alias("origin"))


def repaired_status_counts(spark: SparkSession, folder: str, deduplicate: bool = False) -> DataFrame:
    """The stored status counts with one row per window and status, and those that only the archive has."""
    keys = ["window_start", "window_end", "ride_status"]
    return merge_windows(read_table(spark, folder, STATUS_COUNTS), archive_window_counts(spark, folder, deduplicate), keys, "count")


def repaired_passenger_counts(spark: SparkSession, folder: str, deduplicate: bool = False) -> DataFrame:
    """The stored passenger sums with one row per window, and those that only the archive has."""
    pickups = archive_window_counts(spark, folder, deduplicate).where(F.col("ride_status") == PICKUP)
    return merge_windows(read_table(spark, folder, PASSENGER_COUNTS), pickups, ["window_start", "window_end"], "sum_passengers")


def repair_stored_windows(spark: SparkSession, folder: str, status_target: str, passenger_target: str, deduplicate: bool = False) -> DataFrame:
    """Write both repaired tables to existing, empty ones, and return the status counts with their origin.

    The stored tables stay as they are until the repaired ones take their place.
    Repairing those again changes nothing.
    """
    repaired = materialize(repaired_status_counts(spark, folder, deduplicate))
    append(repaired, status_target)
    append(repaired_passenger_counts(spark, folder, deduplicate), passenger_target)
    return repaired
