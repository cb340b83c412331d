"""Profiles of the feed: rates, shares, rejects, anomalies, lags and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridepulse.functions.timecols import seconds_between, window_start
from ridepulse.operators import decode as D
from ridepulse.operators import records as R
from ridepulse.operators import windows as W
from ridepulse.operators.lineage import materialize
from ridepulse.operators.quantiles import exact_percentiles
from ridepulse.plans.feed import decoded, distinct_messages, kept_records
from ridepulse.sources import messages as M


def _share_of_window(count: str, total: str = "_window_total") -> Column:
    return F.col(count) / F.col(total)


def _with_window_total(df: DataFrame, count: str, keys=("window_start",)) -> DataFrame:
    # Runs on aggregated rows (one per window and category), so the window
    # partition holds a handful of rows.
    return df.withColumn("_window_total", F.sum(count).over(Window.partitionBy(*keys)))


def stream_profile(spark: SparkSession, folder: str, window_seconds: int = 3600,
                   subscription: str = M.LIVE) -> DataFrame:
    """Messages per window and status value, with the share of the window and the rate per second.

    Messages that fail validation have a row of their own, with ``rejected`` set and no status.
    """
    dec = decoded(spark, folder, subscription)
    status = F.when(F.col("accepted"), F.col("ride_status"))
    msgs = distinct_messages(dec.select("message_id", "publish_time", status.alias("status"), (~F.col("accepted")).alias("rejected")))
    counts = W.with_window(msgs, window_seconds).groupBy(W.WINDOW, "status", "rejected").agg(
        F.count(F.lit(1)).alias("messages")
    )
    counts = counts.select(*W.bounds(), "status", "rejected", "messages")
    return _with_window_total(counts, "messages").select(
        "window_start", "window_end", "status", "rejected", "messages",
        _share_of_window("messages").alias("share"),
        (F.col("messages") / F.lit(float(window_seconds))).alias("per_second"),
    )


def _verdicts(spark: SparkSession, folder: str, subscription: str) -> DataFrame:
    dec = decoded(spark, folder, subscription)
    return distinct_messages(
        dec.select("message_id", "publish_time", "accepted", "reason", "missing_field", "ride_status")
    )


def reject_summary(spark: SparkSession, folder: str, window_seconds: int = 3600,
                   subscription: str = M.LIVE) -> DataFrame:
    """Rejected messages per window, reason and missing key, with their share."""
    msgs = W.with_window(_verdicts(spark, folder, subscription), window_seconds)
    counts = msgs.groupBy(W.WINDOW, "reason", "missing_field").agg(F.count(F.lit(1)).alias("rejects"))
    counts = _with_window_total(counts.select(*W.bounds(), "reason", "missing_field", "rejects"), "rejects")
    return counts.where(F.col("reason").isNotNull()).select(
        "window_start", "reason", "missing_field", "rejects",
        _share_of_window("rejects").alias("share"),
    )


def reject_examples(spark: SparkSession, folder: str, window_seconds: int = 3600, subscription: str = M.LIVE) -> DataFrame:
    """Every distinct payload rejected in a window, with its reason, number, first message and the times it was seen."""
    rejects = W.with_window(distinct_messages(D.rejected(decoded(spark, folder, subscription))), window_seconds)
    first = F.min(F.struct("publish_time", "message_id")).alias("first")
    seen = rejects.groupBy(W.WINDOW, "reason", "missing_field", "data").agg(
        F.count(F.lit(1)).alias("messages"), first, F.max("publish_time").alias("last_seen"))
    return seen.select(F.col("window.start").alias("window_start"), "reason", "missing_field", "data", "messages",
                       F.col("first.message_id").alias("first_message_id"), F.col("first.publish_time").alias("first_seen"), "last_seen")


def message_accounting(spark: SparkSession, folder: str, window_seconds: int = 3600,
                       subscription: str = M.LIVE) -> DataFrame:
    """Per window, every message is rejected, filtered out by status, or kept."""
    msgs = W.with_window(_verdicts(spark, folder, subscription), window_seconds)
    kept = F.col("accepted") & R.is_kept()
    agg = msgs.groupBy(W.WINDOW).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("accepted") & ~R.is_kept()).alias("filtered_out"),
        F.count_if(kept).alias("kept"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "messages", "rejected", "filtered_out", "kept")


def status_value_audit(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Status values outside pickup, enroute and dropoff, compared byte for byte."""
    recs = distinct_messages(D.accepted(decoded(spark, folder, subscription)))
    odd = recs.where(~F.coalesce(F.col("ride_status").isin(*R.KNOWN_STATUSES), F.lit(False)))
    return odd.groupBy("ride_status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def anomaly_tests() -> list[tuple[str, Column]]:
    """Anomalies that validation lets through, with the test for each."""
    return [
        ("null_ride_id", F.col("ride_id").isNull()),
        ("null_timestamp", F.col("timestamp").isNull()),
        ("null_passenger_count", F.col("passenger_count").isNull()),
        ("text_passenger_count", F.coalesce(F.col("passenger_count_is_text"), F.lit(False))),
        ("nan_coordinate", F.coalesce(F.isnan("latitude") | F.isnan("longitude"), F.lit(False))),
        ("odd_status", ~F.coalesce(F.col("ride_status").isin(*R.KNOWN_STATUSES), F.lit(False))),
    ]


def payload_anomalies(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Accepted messages per suspicious value; a message may count several times."""
    tests = anomaly_tests()
    names = [name for name, _ in tests]
    dec = decoded(spark, folder, subscription).where("accepted")
    flags = distinct_messages(dec.select("message_id", *[test.alias(name) for name, test in tests]))
    totals = flags.agg(*[F.count_if(F.col(name)).alias(name) for name in names])
    stacked = totals.unpivot([], names, "anomaly", "messages")
    return stacked.where(F.col("messages") > 0)


def _lags(spark: SparkSession, folder: str, subscription: str) -> DataFrame:
    kept = kept_records(spark, folder, subscription).where(F.col("timestamp").isNotNull())
    return kept.withColumn("lag_s", seconds_between(F.col("publish_time"), F.col("timestamp")))


def late_publications(spark: SparkSession, folder: str, window_seconds: int = 3600,
                      subscription: str = M.LIVE) -> DataFrame:
    """Kept records whose publish-time window differs from their payload-time window."""
    lags = _lags(spark, folder, subscription)
    by_publish = window_start(F.col("publish_time"), window_seconds)
    by_payload = window_start(F.col("timestamp"), window_seconds)
    return lags.where(by_publish != by_payload).select(
        "message_id", "ride_id", "ride_status", "timestamp", "publish_time", "lag_s"
    )


def lag_distribution(df: DataFrame, key: str, lag: str = "lag_s") -> DataFrame:
    """n, min, max and exact median and p99 (linear interpolation) per key.

    The narrow ``(key, lag)`` rows are materialised once, so the upstream
    work (decoding, filtering) runs once although the percentile search
    reads them in several passes.  The percentiles come from a distributed
    rank search, so a busy window is never gathered in one task.
    """
    lags = materialize(df.select(key, lag))
    basic = lags.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(lag).alias("min_lag_s"), F.max(lag).alias("max_lag_s")
    )
    quantiles = exact_percentiles(lags, [key], lag, {"median_lag_s": 0.5, "p99_lag_s": 0.99})
    return basic.join(quantiles, key).select(key, "n", "min_lag_s", "max_lag_s", "median_lag_s", "p99_lag_s")


def publish_lag_summary(spark: SparkSession, folder: str, window_seconds: int = 3600,
                        subscription: str = M.LIVE) -> DataFrame:
    """Per publish hour, the exact distribution of publish lag of kept records."""
    lags = _lags(spark, folder, subscription).withColumn(
        "window_start", window_start(F.col("publish_time"), window_seconds))
    return lag_distribution(lags, "window_start")


def approx_lag_quantiles(spark: SparkSession, folder: str, window_seconds: int = 3600,
                         accuracy: int = 10000, subscription: str = M.LIVE) -> DataFrame:
    """Per publish hour, approximate median and p99 of publish lag (bounded memory
    sketches, combined map-side), with the exact count."""
    lags = _lags(spark, folder, subscription)
    q = F.percentile_approx(F.col("lag_s"), [0.5, 0.99], accuracy)
    agg = lags.groupBy(W.window_of("publish_time", window_seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(F.col("w.start").alias("window_start"), "n",
                      F.col("q")[0].alias("median_lag_s"), F.col("q")[1].alias("p99_lag_s"))


def approx_distinct_rides(spark: SparkSession, folder: str, window_seconds: int = 3600,
                          subscription: str = M.LIVE) -> DataFrame:
    """Per publish hour, an estimate of distinct ride ids from a Theta sketch, exact for few ids."""
    recs = D.accepted(decoded(spark, folder, subscription)).where(F.col("ride_id").isNotNull())
    agg = recs.groupBy(W.window_of("publish_time", window_seconds).alias("w")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("ride_id")).alias("rides_estimate")
    )
    return agg.select(F.col("w.start").alias("window_start"), "rides_estimate")


def hot_rides(spark: SparkSession, folder: str, k: int = 10, subscription: str = M.LIVE) -> DataFrame:
    """The k ride ids with most messages (ties by id), with share and status split."""
    recs = distinct_messages(D.accepted(decoded(spark, folder, subscription)).select(
        "message_id", "ride_id", "ride_status"))
    # Per-ride counts (NULL ids included) are materialised once, so the
    # total and the ranking read the same aggregate and the feed is decoded
    # once.
    per_ride = materialize(recs.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ride_status") == R.PICKUP).alias("pickups"),
        F.count_if(F.col("ride_status") == R.DROPOFF).alias("dropoffs"),
    ))
    total = per_ride.agg(F.sum("messages")).scalar()
    top = per_ride.where(F.col("ride_id").isNotNull()).orderBy(F.desc("messages"), F.asc("ride_id")).limit(k)
    return top.select("ride_id", "messages", (F.col("messages") / total).alias("share"),
                      "pickups", "dropoffs")


def message_rate_peaks(spark: SparkSession, folder: str, k: int = 10,
                       subscription: str = M.LIVE) -> DataFrame:
    """The k busiest minutes by messages, valid or not (ties by earlier minute)."""
    env = M.of_subscription(M.read_messages(spark, folder), subscription)
    msgs = distinct_messages(env.select("message_id", "publish_time"))
    per_minute = msgs.groupBy(W.window_of("publish_time", 60).alias("m")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = per_minute.select(F.col("m.start").alias("minute_start"), "messages").orderBy(
        F.desc("messages"), F.asc("minute_start")
    ).limit(k)
    return top.select("minute_start", "messages", (F.col("messages") / F.lit(60.0)).alias("per_second"))
