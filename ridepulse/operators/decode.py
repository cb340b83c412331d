"""Validate and decode message payloads.

`decode` keeps every envelope and adds the verdict and the typed fields, so
one parse serves the accepted records, the rejects and the profiles.  A
message is *accepted* when its payload is a JSON object holding all of
``ride_id``, ``timestamp``, ``ride_status`` and ``passenger_count`` (a JSON
null counts as present).  Otherwise ``reason`` says why: ``not_json`` (not
UTF-8, not one JSON value, or not an object) or ``missing_field``, with the
first absent key in ``missing_field``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import payload as P

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"

RECORD_COLUMNS = ("message_id", "publish_time", "ride_id", "timestamp", "ride_status", "passenger_count")
PAYLOAD_COLUMNS = (
    "ride_id",
    "point_idx",
    "latitude",
    "longitude",
    "timestamp",
    "meter_reading",
    "meter_increment",
    "ride_status",
    "passenger_count",
)


_barrier_ids = itertools.count()


def decode(messages: DataFrame, data: str = "data") -> DataFrame:
    """Envelopes plus ``is_object``, ``accepted``, ``reason``, ``missing_field``
    and the payload fields typed by the value rules.

    Added columns: ``ride_id``, ``timestamp`` (UTC), ``ride_status``,
    ``passenger_count``, ``point_idx``, ``latitude``, ``longitude``,
    ``meter_reading``, ``meter_increment`` and ``passenger_count_is_text``
    (the count came as a string holding an integer).

    The work is staged in projections whose intermediate columns are each
    used several times, so the optimizer keeps them apart and every parse
    and lookup runs once per row; unused fields are pruned away.
    """
    columns = list(messages.columns)
    staged = messages.withColumn("_wrapped", P.wrapped_payload(F.col(data)))
    staged = staged.select(
        *columns,
        P.fast_decided(F.col("_wrapped")).alias("_decided"),
        P.object_fields(F.col("_wrapped")).alias("_obj"),
    )
    staged = staged.select(
        *columns, "_decided", "_obj", P.exact_fields(F.col(data), F.col("_decided")).alias("_exact")
    )
    raw = P.raw_fields(F.col("_decided"), F.col("_obj"), F.col("_exact"))
    staged = staged.select(*columns, *[raw[name].alias(f"_r_{name}") for name in P.RAW_FIELDS])
    r = {name: F.col(f"_r_{name}") for name in P.RAW_FIELDS}
    is_object = F.coalesce(r["is_object"], F.lit(False))
    missing = F.when(is_object, r["missing_field"])
    reason = (
        F.when(~is_object, F.lit(NOT_JSON))
        .when(missing.isNotNull(), F.lit(MISSING_FIELD))
        .otherwise(F.lit(None).cast("string"))
    )
    staged = staged.select(*columns, is_object.alias("is_object"), reason.alias("reason"),
                           missing.alias("missing_field"), *[r[n] for n in P.RAW_FIELDS if n not in
                                                              ("is_object", "missing_field")])
    pc_text = F.col("_r_passenger_count_text")
    decoded = staged.select(
        *columns,
        "is_object",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "missing_field",
        F.col("_r_ride_id").alias("ride_id"),
        P.utc_timestamp(F.col("_r_ts_text")).alias("timestamp"),
        F.col("_r_ride_status").alias("ride_status"),
        P.integer_value(F.col("_r_passenger_count_int"), pc_text).alias("passenger_count"),
        F.coalesce(F.regexp_like(pc_text, F.lit(P.INTEGER_TEXT)), F.lit(False)).alias("passenger_count_is_text"),
        P.integer_value(F.col("_r_point_idx_int"), F.col("_r_point_idx_text")).alias("point_idx"),
        *[F.col(f"_r_{k}").alias(k) for k in P.DOUBLE_KEYS],
    )
    # The metrics node keeps later filters on decoded columns above the
    # decode: pushed below it, they would inline the parse many times over.
    # Its counters are reported with the query (progress of a stream).
    return decoded.observe(
        f"decode_{next(_barrier_ids)}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == NOT_JSON).alias("not_json"),
        F.count_if(F.col("reason") == MISSING_FIELD).alias("missing_field"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded records of accepted messages: envelope id and time plus the four fields."""
    return decoded.where("accepted").select(*RECORD_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Envelopes of messages that failed validation, with reason and missing key."""
    return decoded.where(~F.col("accepted")).select(
        "message_id", "publish_time", "subscription", "data", "reason", "missing_field"
    )
