"""When messages arrived, against when they were published: lateness and backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.timecols import seconds_between, window_start
from ridepulse.operators.joins import BROADCAST_ROWS
from ridepulse.operators.lineage import materialize
from ridepulse.operators.records import is_kept
from ridepulse.plans.feed import decoded, distinct_messages
from ridepulse.sources import messages as M
from ridepulse.sources.tables import read_table

DELIVERIES = "message_deliveries"
DELAYS = (0, 10, 20, 60, 300, 1800)
MINUTE = 60_000_000

#: The backlog in plain SQL, which compares every minute with every message.
SUBSCRIPTION_BACKLOG_SQL = """
WITH m AS (SELECT DISTINCT message_id, publish_time FROM ride_messages WHERE subscription = 'rides-live'),
     d AS (SELECT message_id, min(delivered_at) AS arrived FROM message_deliveries WHERE subscription = 'rides-live' GROUP BY 1),
     a AS (SELECT publish_time, arrived FROM m LEFT JOIN d USING (message_id)),
     minutes AS (SELECT date_trunc('minute', publish_time) AS minute_start FROM a
                 UNION SELECT date_trunc('minute', arrived) FROM a WHERE arrived IS NOT NULL)
SELECT minute_start, count(publish_time) AS backlog,
       epoch_us(minute_start + INTERVAL 1 MINUTE - min(publish_time)) / 1e6 AS oldest_age_s
FROM minutes LEFT JOIN a ON publish_time < minute_start + INTERVAL 1 MINUTE
                        AND (arrived IS NULL OR arrived >= minute_start + INTERVAL 1 MINUTE)
GROUP BY minute_start
"""


def _floor(micros: Column, width: int, offset: int = 0) -> Column:
    """The greatest multiple of ``width``, shifted by ``offset``, that is not above ``micros``."""
    return micros - F.pmod(micros - offset, F.lit(width))


def first_deliveries(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """(message_id, arrived): when each message of a subscription was first delivered."""
    rows = read_table(spark, folder, DELIVERIES).where(F.col("subscription") == subscription)
    return rows.groupBy("message_id").agg(F.min("delivered_at").alias("arrived"))


def dropped_by_delay(arrivals: DataFrame, delays: Sequence[int] = DELAYS, window_seconds: int = 3600) -> DataFrame:
    """For each window and watermark delay, the kept records and how many of them arrived after the window had closed.

    ``arrivals`` has publish_time, arrived and whether the message is ``kept``; all
    of them close windows.  A window's closing time is the earliest arrival among
    messages published a delay or more after its end.  The earliest arrivals are
    found for each stretch between two such limits.  The least of a stretch and
    all later ones is the closing time, so no record meets all later messages.
    """
    micros = F.unix_micros("publish_time")
    width = window_seconds * 1_000_000
    wide = [d * 1_000_000 for d in delays]
    limits = [_floor(micros, width, d) for d in wide]
    # The latest limit before a message: one row per stretch, combined in each task.
    stretches = arrivals.groupBy((F.greatest(*limits) if len(limits) > 1 else limits[0]).alias("limit")).agg(F.min("arrived").alias("arrived"))
    delay = F.explode(F.array(*[F.lit(d).cast("long") for d in wide])).alias("delay")
    reached = stretches.select("limit", "arrived", delay).select(
        "delay", _floor(F.col("limit") - F.col("delay"), width).alias("closes"), "arrived")
    held = arrivals.where("kept").select((_floor(micros, width) + width).alias("closes")).distinct()
    later = Window.partitionBy("delay").orderBy(F.desc("closes"))
    closing = reached.union(held.select(delay, "closes", F.lit(None).cast("timestamp"))).groupBy("delay", "closes").agg(
        F.min("arrived").alias("arrived")).select("delay", "closes", F.min("arrived").over(later).alias("closed_at"))
    per_window = materialize(closing.join(held, "closes").groupBy("closes").agg(F.map_from_entries(
        F.collect_list(F.struct("delay", "closed_at"))).alias("closed_at")))
    if per_window.count() <= BROADCAST_ROWS:
        per_window = F.broadcast(per_window)
    late = [F.count_if(F.col("arrived") > F.col("closed_at")[F.lit(d).cast("long")]).alias(f"late_{i}") for i, d in enumerate(wide)]
    counts = arrivals.where("kept").select("arrived", (_floor(micros, width) + width).alias("closes")).join(per_window, "closes").groupBy(
        "closes").agg(F.count(F.lit(1)).alias("kept"), *late)
    rows = F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("delay_s"), F.col(f"late_{i}").alias("dropped"))
                               for i, d in enumerate(delays)])).alias("row")
    return counts.select("closes", "kept", rows).select(
        F.timestamp_micros(F.col("closes") - width).alias("window_start"), "row.delay_s", "kept", "row.dropped")


def window_lateness(spark: SparkSession, folder: str, delays: Sequence[int] = DELAYS, window_seconds: int = 3600,
                    subscription: str = M.LIVE) -> DataFrame:
    """Per publish window, how many kept records each watermark delay would drop, to choose the delay."""
    messages = distinct_messages(decoded(spark, folder, subscription).select(
        "message_id", "publish_time", (F.col("accepted") & is_kept()).alias("kept")))
    arrivals = materialize(messages.join(first_deliveries(spark, folder, subscription), "message_id").select("publish_time", "arrived", "kept"))
    return dropped_by_delay(arrivals, delays, window_seconds)


def backlog(arrivals: DataFrame) -> DataFrame:
    """Pending messages and the age of the oldest at the end of each minute in which one was published or arrived.

    ``arrivals`` has publish_time and arrived, null if never.  A message is pending
    from the minute it was published to the one before it arrived, so each counts
    up once and down once, and running totals give the backlog.  The oldest
    pending message is the first published among those that arrive later, or
    never: a running minimum from the end.  Both run over one row per minute.
    """
    published, arrived = _floor(F.unix_micros("publish_time"), MINUTE), _floor(F.unix_micros("arrived"), MINUTE)
    never = F.lit(1 << 62)
    ends = F.when(arrived.isNull(), never).otherwise(F.greatest(arrived, published))
    no_time = F.lit(None).cast("timestamp")
    entries = F.array(
        F.struct(published.alias("minute"), F.lit(1).alias("change"), no_time.alias("published")),
        F.struct(ends.alias("minute"), F.lit(-1).alias("change"), F.col("publish_time").alias("published")),
        # Stamped before it was published: it was never pending, but its minute counts.
        F.struct(F.least(arrived, published).alias("minute"), F.lit(0).alias("change"), no_time.alias("published")))
    minutes = arrivals.select(F.explode(entries).alias("e")).groupBy("e.minute").agg(
        F.sum("e.change").alias("change"), F.min("e.published").alias("published"))
    later = Window.orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    running = minutes.select("minute", F.sum("change").over(Window.orderBy("minute")).alias("backlog"),
                             F.min("published").over(later).alias("oldest"))
    end = F.timestamp_micros(F.col("minute") + MINUTE)
    return running.where(F.col("minute") < never).select(
        F.timestamp_micros("minute").alias("minute_start"), "backlog",
        F.when(F.col("oldest") < end, seconds_between(end, F.col("oldest"))).alias("oldest_age_s"))


def subscription_backlog(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Backlog per minute: messages published but not yet received, and the age of the oldest."""
    messages = M.one_per_message(M.of_subscription(read_table(spark, folder, "ride_messages"), subscription).select("message_id", "publish_time"))
    return backlog(messages.join(first_deliveries(spark, folder, subscription), "message_id", "left"))
