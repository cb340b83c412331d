"""Message envelopes: the fixed schema, batch reads and delivery rules.

An envelope is what the broker hands over: an id, the publish time, the
subscription it was read from and the payload bytes.  The broker may
redeliver a message; a redelivered copy repeats the id, publish time and
bytes, so within one subscription the id identifies the message.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.timecols import instant
from ridepulse.sources.tables import read_table

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

LIVE = "rides-live"
TEST = "rides-test"


def as_envelopes(df: DataFrame) -> DataFrame:
    """Project any frame holding the envelope columns onto the fixed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def read_messages(spark: SparkSession, folder: str, table: str = "ride_messages") -> DataFrame:
    """All stored envelopes of a warehouse folder, batch."""
    return as_envelopes(read_table(spark, folder, table))


def of_subscription(messages: DataFrame, subscription: str) -> DataFrame:
    """Messages read from one subscription (pushed down to the scan)."""
    return messages.where(F.col("subscription") == F.lit(subscription))


def skip_backlog(messages: DataFrame, start_at: datetime | str | None) -> DataFrame:
    """Drop messages published before ``start_at``; the source is left as it is.

    Messages published exactly at ``start_at`` are kept.  ``None`` keeps all.
    """
    if start_at is None:
        return messages
    return messages.where(F.col("publish_time") >= instant(start_at))


def one_per_message(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies so each message counts once.

    Copies repeat the subscription, id, publish time and bytes, so they are
    identical rows and so is anything derived from them: a plain ``distinct``
    removes them, as a hash aggregate that combines map-side.  Apply it after
    filtering and projecting, so the shuffle moves only narrow rows of the
    messages that matter.  The frame must hold ``message_id``.
    """
    return df.distinct()


def spread(df: DataFrame) -> DataFrame:
    """In a local session, spread a scan with fewer splits than cores (a single
    small file) round-robin over the cores, so that decoding runs in parallel.
    On a cluster the scan's splits are left as they are: no payload moves."""
    context = df.sparkSession.sparkContext
    cores = context.defaultParallelism
    if context.master.startswith("local") and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
