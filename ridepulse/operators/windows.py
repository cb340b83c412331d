"""Tumbling windows and window-scoped deduplication.

Windows are ``[start, start + W)``, aligned to 1970-01-01 00:00 UTC.  The
window column is Spark's ``window`` struct, so the same aggregation is a
batch group-by or, after a watermark, a streaming stateful aggregate that
emits each window once when it closes.

Deduplication is scoped to a window and a status: records sharing a ride id
(exact text; a NULL id is one id) form a group, represented by its first
record by ``(publish_time, message_id)``.  Groups are reduced with
associative aggregates (min of a struct, count), so a hot ride is combined
map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "window"


def window_of(time: str | Column, seconds: int) -> Column:
    col = F.col(time) if isinstance(time, str) else time
    return F.window(col, f"{int(seconds)} seconds")


def with_window(df: DataFrame, seconds: int = 3600, time: str = "publish_time") -> DataFrame:
    """Add the ``window`` struct of each row's ``time``."""
    return df.withColumn(WINDOW, window_of(time, seconds))


def bounds(window: str = WINDOW) -> list[Column]:
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]


def tumbling_window(df: DataFrame, seconds: int = 3600, time: str = "publish_time") -> DataFrame:
    """Attach ``window_start`` and ``window_end`` and drop the struct."""
    return with_window(df, seconds, time).select("*", *bounds()).drop(WINDOW)


def ride_groups(
    kept: DataFrame,
    keys: tuple[str, ...] = (WINDOW, "ride_status"),
    ride: str = "ride_id",
    order: tuple[str, ...] = ("publish_time", "message_id"),
    carry: tuple[str, ...] = ("message_id", "publish_time", "passenger_count"),
) -> DataFrame:
    """One row per group with the first record's ``carry`` columns and ``copies``.

    ``kept`` must already hold one row per message.
    """
    first = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(c) for c in carry]))
    grouped = kept.groupBy(*keys, ride).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(*keys, ride, *[F.col(f"_first.{c}").alias(c) for c in carry], "copies")


def window_counts(kept: DataFrame, deduplicate: bool, seconds: int = 3600) -> DataFrame:
    """Per window and status: ``count`` (records, or rides when deduplicating),
    ``sum_passengers`` over the counted pickups, and the duplicate tally
    ``raw`` / ``distinct`` / ``dropped`` (``dropped`` is 0 when not
    deduplicating).

    ``kept`` holds one row per kept message with ``publish_time``,
    ``message_id``, ``ride_id``, ``ride_status`` and ``passenger_count``.
    """
    return count_windows(with_window(kept, seconds), deduplicate)


def count_windows(windowed: DataFrame, deduplicate: bool) -> DataFrame:
    """`window_counts` of records that hold their ``window`` already."""
    pickup = F.col("ride_status") == F.lit("pickup")
    counts = aggregate_windows(windowed, "ride_status", "passenger_count", deduplicate, summed=pickup)
    return counts.withColumnRenamed("total", "sum_passengers")


def aggregate_windows(windowed: DataFrame, key: str, field: str, deduplicate: bool = False,
                      identity: str = "ride_id", summed: Column | None = None) -> DataFrame:
    """Per window and value of ``key``: the ``count`` of records and the ``total``
    of ``field``, a column other than ``key``.

    When deduplicating, records with the same ``identity`` count once in a
    window and key, and the first of them supplies ``field``.  ``summed``
    limits the total to some records, by ``key`` or ``field``.
    """
    total = F.sum(F.col(field) if summed is None else F.when(summed, F.col(field))).alias("total")
    if deduplicate:
        groups = ride_groups(windowed, (WINDOW, key), identity, carry=(field,))
        agg = groups.groupBy(WINDOW, key).agg(F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("distinct"), total)
    else:
        agg = windowed.groupBy(WINDOW, key).agg(F.count(F.lit(1)).alias("raw"), total).withColumn("distinct", F.col("raw"))
    return agg.select(*bounds(), key, F.col("distinct").alias("count"), "total", "raw", "distinct",
                      (F.col("raw") - F.col("distinct")).alias("dropped"))


def count_repeats(kept: DataFrame, horizon_seconds: int, seconds: int = 3600,
                  keys: tuple[str, ...] = ("ride_id", "ride_status"), time: str = "publish_time") -> DataFrame:
    """Records and ``repeats`` per ``keys``, window and stretch of time.  A record
    repeats when an earlier one of its keys is at most the horizon older.

    Time is cut into stretches one horizon wide, and again at window bounds.
    All but the first record of a stretch repeat; the first one does when the
    last record of the stretch before is near enough.  So records are only
    aggregated, combined map-side, and a busy ride has one row per stretch.
    NULL keys match each other.
    """
    width = int(horizon_seconds) * 1_000_000
    stretch = F.floor(F.unix_micros(time) / F.lit(width)).alias("_stretch")
    stretches = with_window(kept, seconds, time).groupBy(*keys, WINDOW, stretch).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("records"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_first"))
    near = F.coalesce(F.unix_micros("_first") - F.unix_micros(before) <= F.lit(width), F.lit(False))
    return stretches.select(*keys, WINDOW, "records", (F.col("records") - F.when(near, 0).otherwise(1)).alias("repeats"))
