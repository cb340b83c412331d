"""Column expressions that turn a message payload into typed ride fields.

A payload is accepted when it is UTF-8 text holding exactly one JSON object
(surrounding white space allowed, trailing text not).  The grammar is JSON
plus the tokens ``NaN``, ``Infinity`` and ``-Infinity``; a key given twice
keeps its last value.  Those are the rules of Python's ``json`` module, in
which the ride feed is produced and first consumed.

Decoding runs in two tiers inside one projection:

* **Fast tier, JVM.**  The text is wrapped as ``[`` + text + ``]`` and parsed
  strictly into a Variant.  A strict parse that yields a one-element array
  whose element is an object proves the text is a single object with nothing
  after it, because any trailing token would have to be ``,`` (a second
  element) or ``]``, and texts containing ``]`` are not sent down this tier.
  Strict JSON is a subset of the accepted grammar, so an acceptance here is
  final.  About 99% of a live feed takes this tier.
* **Exact tier, Python.**  Everything else (invalid UTF-8, non-JSON text,
  ``NaN``, duplicate keys, a ``]`` anywhere) goes to an Arrow-batched pandas
  UDF that applies ``json.loads``.  The UDF receives NULL for fast-tier rows
  and skips them, so its cost is a near-empty Arrow round trip per batch.

Both tiers produce the same *raw* struct (`RAW_FIELDS`).  Value rules that do
not depend on the parser (timestamp text to UTC, integer text to bigint) are
applied afterwards, once, in Spark.
"""

from __future__ import annotations

import json
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys a ride payload must carry, in the order a missing one is reported.
REQUIRED_KEYS = ("ride_id", "timestamp", "ride_status", "passenger_count")

# Payload fields kept as text.
STRING_KEYS = ("ride_id", "ride_status")
# Payload fields converted to 64-bit integers.
INTEGER_KEYS = ("point_idx", "passenger_count")
# Payload fields converted to doubles.
DOUBLE_KEYS = ("latitude", "longitude", "meter_reading", "meter_increment")

# Raw decode result shared by both tiers.
#   is_object      payload is one JSON object
#   missing_field  first absent required key, NULL when all are present
#   <key>          JSON string value of a text field (NULL when not a string)
#   ts_text        JSON string value of ``timestamp``
#   <key>_int      JSON integer value (NULL for other JSON types)
#   <key>_text     JSON string value of an integer field
#   <key> doubles  JSON number value as double (NaN and infinities kept)
RAW_SCHEMA = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("missing_field", T.StringType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("ride_status", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("point_idx_int", T.LongType()),
        T.StructField("point_idx_text", T.StringType()),
        T.StructField("passenger_count_int", T.LongType()),
        T.StructField("passenger_count_text", T.StringType()),
    ]
    + [T.StructField(k, T.DoubleType()) for k in DOUBLE_KEYS]
)
RAW_FIELDS = tuple(f.name for f in RAW_SCHEMA.fields)

_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1
_VARIANT_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A text that is a whole integer and nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# An ISO-8601 date-time: date, then optionally a time (optional seconds and
# fraction) with an optional offset.
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)
# The end of a valid date-time that carries its offset.
_ENDS_WITH_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


# ---------------------------------------------------------------- exact tier
def _clean_text(value: str) -> str:
    """Strings holding lone surrogates cannot travel as UTF-8; replace them."""
    try:
        value.encode("utf-8")
        return value
    except UnicodeEncodeError:
        return value.encode("utf-8", "replace").decode("utf-8")


def _as_int(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return value if _INT64_MIN <= value <= _INT64_MAX else None
    return None


def _as_double(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, int):
        try:
            return float(value)
        except OverflowError:
            return math.copysign(math.inf, value)
    return None


def decode_payload_exact(payload) -> dict | None:
    """Decode one payload (bytes or str) by the accepted grammar.

    Returns the `RAW_SCHEMA` fields as a dict; ``is_object`` is False when the
    payload is not a single JSON object.
    """
    if payload is None:
        return None
    if isinstance(payload, str):
        text = payload
    else:
        try:
            text = bytes(payload).decode("utf-8")
        except UnicodeDecodeError:
            return {"is_object": False}
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return {"is_object": False}
    if not isinstance(obj, dict):
        return {"is_object": False}
    out: dict = {"is_object": True}
    out["missing_field"] = next((k for k in REQUIRED_KEYS if k not in obj), None)
    for key in STRING_KEYS:
        value = obj.get(key)
        out[key] = _clean_text(value) if isinstance(value, str) else None
    ts = obj.get("timestamp")
    out["ts_text"] = _clean_text(ts) if isinstance(ts, str) else None
    for key in INTEGER_KEYS:
        value = obj.get(key)
        out[f"{key}_int"] = _as_int(value)
        out[f"{key}_text"] = _clean_text(value) if isinstance(value, str) else None
    for key in DOUBLE_KEYS:
        out[key] = _as_double(obj.get(key))
    return out


def _exact_tier(data: pd.Series) -> pd.DataFrame:
    columns = {name: [None] * len(data) for name in RAW_FIELDS}
    todo = data.notna().to_numpy().nonzero()[0]
    for i in todo:
        decoded = decode_payload_exact(data.iat[i])
        for name, value in decoded.items():
            columns[name][i] = value
    frame = pd.DataFrame(columns, index=data.index)
    for name in ("is_object",):
        frame[name] = frame[name].astype("boolean")
    for name in ("point_idx_int", "passenger_count_int"):
        frame[name] = frame[name].astype("Int64")
    for name in DOUBLE_KEYS:
        # A masked array keeps NaN as a value; a plain float column would
        # turn it into NULL on the way to Arrow.
        values = columns[name]
        mask = np.array([v is None for v in values], dtype=bool)
        filled = np.array([0.0 if v is None else v for v in values], dtype="float64")
        frame[name] = pd.arrays.FloatingArray(filled, mask)
    return frame


# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
exact_tier_udf = F.pandas_udf(_exact_tier, returnType=RAW_SCHEMA)


# ----------------------------------------------------------------- fast tier
ALL_KEYS = REQUIRED_KEYS + tuple(k for k in STRING_KEYS + INTEGER_KEYS + DOUBLE_KEYS if k not in REQUIRED_KEYS)
# The object's keys as Variant fields: NULL when absent, a Variant null when JSON null.
_OBJECT_FIELDS = "struct<" + ", ".join(f"`{k}`: variant" for k in ALL_KEYS) + ">"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def object_fields(wrapped: Column) -> Column:
    """The payload object's keys as a struct of Variants (one lookup per row)."""
    return F.try_variant_get(wrapped, "$[0]", _OBJECT_FIELDS)


def fast_fields(obj: Column) -> dict[str, Column]:
    """Raw fields from the struct made by `object_fields`."""
    fields = {"is_object": F.lit(True)}
    missing = F.lit(None).cast("string")
    for key in reversed(REQUIRED_KEYS):
        missing = F.when(obj[key].isNull(), F.lit(key)).otherwise(missing)
    fields["missing_field"] = missing

    def text_of(key: str) -> Column:
        return F.when(_kind(obj[key]) == "STRING", F.variant_get(obj[key], "$", "string"))

    for key in STRING_KEYS:
        fields[key] = text_of(key)
    fields["ts_text"] = text_of("timestamp")
    for key in INTEGER_KEYS:
        fields[f"{key}_int"] = F.when(
            _kind(obj[key]).isin(*_VARIANT_INT_TYPES), F.variant_get(obj[key], "$", "bigint")
        )
        fields[f"{key}_text"] = text_of(key)
    for key in DOUBLE_KEYS:
        k = _kind(obj[key])
        fields[key] = F.when(
            k.isin(*_VARIANT_INT_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
            F.variant_get(obj[key], "$", "double"),
        )
    return fields


def wrapped_payload(data: Column) -> Column:
    """Strict Variant of ``[payload]`` when the fast tier may decide, else NULL."""
    text = data.cast("string")
    candidate = F.is_valid_utf8(data) & F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{"))
    # A payload holding ``]`` could close the array itself; then it does not
    # also parse as the value of an object's key.
    whole = (F.instr(text, "]") == 0) | F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit("}"))).isNotNull()
    return F.when(candidate & whole, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def fast_decided(wrapped: Column) -> Column:
    """True when the fast tier's verdict is final (exactly one object parsed)."""
    return F.coalesce(
        wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull(), F.lit(False)
    )


def exact_fields(data: Column, decided: Column) -> Column:
    """The exact tier's struct; NULL input (and output) for rows already decided."""
    return exact_tier_udf(F.when(~decided, data))


def raw_fields(decided: Column, obj: Column, exact: Column) -> dict[str, Column]:
    """Each `RAW_SCHEMA` field from the deciding tier."""
    fast = fast_fields(obj)
    return {name: F.when(decided, fast[name]).otherwise(exact[name]) for name in RAW_FIELDS}


# ------------------------------------------------------------- value rules
def integer_value(int_col: Column, text_col: Column) -> Column:
    """A JSON integer, or a JSON string holding only an integer; else NULL."""
    from_text = F.when(
        F.regexp_like(text_col, F.lit(INTEGER_TEXT)), text_col.try_cast("bigint")
    )
    return F.coalesce(int_col, from_text)


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; no offset means UTC; otherwise NULL.

    The result does not depend on the session time zone.
    """
    date_only = F.length(text) == 10
    zoned = F.regexp_like(text, F.lit(_ENDS_WITH_OFFSET)) & ~date_only
    normalized = (
        F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .when(zoned, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(F.regexp_like(text, F.lit(ISO_DATETIME)), normalized.try_cast("timestamp"))
