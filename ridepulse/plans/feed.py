"""Shared first steps over the stored message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import decode as D
from ridepulse.operators.records import filter_status
from ridepulse.sources import messages as M


def envelopes(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Stored envelopes of one subscription (copies not yet collapsed)."""
    return M.spread(M.of_subscription(M.read_messages(spark, folder), subscription))


def decoded(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Every envelope of a subscription with its verdict and fields."""
    return D.decode(envelopes(spark, folder, subscription))


def kept_records(df_or_spark, folder: str | None = None, subscription: str = M.LIVE,
                 columns: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted pickup and dropoff records, one per message.

    Takes either envelopes (a DataFrame) or a session and folder.  With
    ``columns`` (which must include ``message_id``) only those columns are
    kept, before copies are collapsed, so the shuffle carries no more than
    the query reads.
    """
    if isinstance(df_or_spark, DataFrame):
        dec = D.decode(df_or_spark)
    else:
        dec = decoded(df_or_spark, folder, subscription)
    kept = filter_status(D.accepted(dec))
    if columns is not None:
        kept = kept.select(*columns)
    return M.one_per_message(kept)


def distinct_messages(df: DataFrame) -> DataFrame:
    """Collapse copies of a single-subscription frame by message id."""
    return M.one_per_message(df)
