"""Joins Spark lacks as a single operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Interval sides up to this many rows are broadcast; larger ones are joined
# through time buckets.
BROADCAST_ROWS = 100_000


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    time: str,
    start: str,
    end: str,
    keys: list[tuple[str, str]],
    carry: list[str],
    bucket_seconds: int = 86_400,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Events whose ``time`` lies in ``[start, end)`` of an interval with equal
    keys, with the interval's ``carry`` columns.  A NULL ``start`` or ``end``
    leaves that side open.

    The interval side is counted first.  When it is small it is broadcast
    and each event is matched in memory; otherwise every interval is
    exploded into the time buckets it covers and both sides are
    shuffled on ``(keys, bucket)``, so no pair is formed outside a bucket.
    """
    iv = intervals.select(
        *[F.col(right).alias(f"_iv_{right}") for _, right in keys],
        F.col(start).alias("_iv_start"), F.col(end).alias("_iv_end"),
        *[F.col(c).alias(f"_iv_{c}") for c in carry],
    )
    t = F.col(time)
    inside = (F.col("_iv_start").isNull() | (t >= F.col("_iv_start"))) & (
        F.col("_iv_end").isNull() | (t < F.col("_iv_end"))
    )
    key_match = [F.col(left) == F.col(f"_iv_{right}") for left, right in keys]
    out = [*[F.col(c) for c in events.columns], *[F.col(f"_iv_{c}").alias(c) for c in carry]]
    if iv.count() <= broadcast_rows:
        cond = inside
        for m in key_match:
            cond = cond & m
        return events.join(F.broadcast(iv), cond, "inner").select(*out)

    width = int(bucket_seconds) * 1_000_000
    span = events.agg(F.min(time).alias("lo"), F.max(time).alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    first = F.floor(F.unix_micros(F.coalesce("_iv_start", lo)) / width).cast("bigint")
    last = F.floor(F.unix_micros(F.coalesce("_iv_end", hi)) / width).cast("bigint")
    iv_buckets = iv.where(first <= last).withColumn("_bucket", F.explode(F.sequence(first, last)))
    ev = events.withColumn("_bucket", F.floor(F.unix_micros(t) / width).cast("bigint"))
    cond = inside & (F.col("_bucket") == F.col("_ivb"))
    for m in key_match:
        cond = cond & m
    return ev.join(iv_buckets.withColumnRenamed("_bucket", "_ivb"), cond, "inner").select(*out)
