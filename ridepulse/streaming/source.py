"""Streaming envelope sources.

The feed is a streaming DataFrame holding the envelope columns, such as a
projection of a broker's stream, or a landing folder of envelope files
(Parquet by default).  The schema is declared, never inferred, and source
progress is tracked in each query's checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources import messages as M

ARRIVAL = "_arrived"


def envelope_stream(spark: SparkSession, source: str | DataFrame, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of a streaming DataFrame, or of the files landing in a folder, with the fixed schema."""
    if isinstance(source, DataFrame):
        return M.as_envelopes(source)
    reader = spark.readStream.format(fmt).schema(M.ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return M.as_envelopes(reader.load(source))


def of_feed(stream: DataFrame, subscription: str, start_at: datetime | str | None = None) -> DataFrame:
    """One subscription's messages.  Those published before ``start_at`` are
    skipped (the backlog purge, which leaves the source untouched)."""
    return M.skip_backlog(M.of_subscription(stream, subscription), start_at)


def deliver_once(stream: DataFrame, redelivery_seconds: float) -> DataFrame:
    """Each message once, however late it was published or delivered.

    Ids are remembered by arrival time, so no message is too late.  A copy that
    arrives more than ``redelivery_seconds`` after the first is taken for a new
    message.  Apply it to narrow rows: it shuffles them by message id.
    """
    arriving = stream.withColumn(ARRIVAL, F.current_timestamp()).withWatermark(ARRIVAL, f"{float(redelivery_seconds)} seconds")
    return arriving.dropDuplicatesWithinWatermark(["subscription", "message_id"]).drop(ARRIVAL)
