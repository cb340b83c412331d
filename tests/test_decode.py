"""Validation and decoding, one case per payload shape."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from ridepulse.functions.payload import fast_decided, wrapped_payload
from ridepulse.operators.decode import decode
from ridepulse.sources.messages import ENVELOPE_SCHEMA

# A well-formed payload; every case below is made up for the test.
GOOD = {
    "ride_id": "a", "point_idx": 12, "latitude": 40.75, "longitude": -73.81,
    "timestamp": "2026-03-02T18:04:09.25-05:00", "meter_reading": 11.2,
    "meter_increment": 0.3, "ride_status": "dropoff", "passenger_count": 3,
}


def good(**changes) -> bytes:
    payload = dict(GOOD)
    for key, value in changes.items():
        if value is KeyError:
            payload.pop(key)
        else:
            payload[key] = value
    return json.dumps(payload).encode()


RAW = json.dumps(GOOD)
# (payload bytes, reason, missing_field, expected decoded fields)
CASES = {
    "unchanged": (good(), None, None, {"passenger_count": 3}),
    "multi_line": (json.dumps(GOOD, indent=2).encode(), None, None, {"ride_id": "a"}),
    "plain_text": (b"zone 7 meter fault", "not_json", None, {}),
    "empty": (b"", "not_json", None, {}),
    "truncated": (RAW[:40].encode(), "not_json", None, {}),
    "single_quotes": (RAW.replace('"', "'").encode(), "not_json", None, {}),
    "no_timestamp": (good(timestamp=KeyError), "missing_field", "timestamp", {}),
    "empty_object": (b"{}", "missing_field", "ride_id", {}),
    "other_case_key": (RAW.replace("passenger_count", "Passenger_Count").encode(), "missing_field",
                       "passenger_count", {}),
    "nan_latitude": (RAW.replace("40.75", "NaN").encode(), None, None, {"ride_id": "a"}),
    "null_ride_id": (good(ride_id=None), None, None, {"ride_id": None}),
    "bad_timestamp": (good(timestamp="nope"), None, None, {"timestamp": None}),
    "null_count": (good(passenger_count=None), None, None, {"passenger_count": None}),
    "text_count": (good(passenger_count="5"), None, None, {"passenger_count": 5}),
    "text_count_and_newline": (good(passenger_count="3\n"), None, None, {"passenger_count": None}),
    "time_and_newline": (good(timestamp="2026-03-02T14:20:31Z\n"), None, None, {"timestamp": None}),
    "array_field": (good(stops=[1, 2]), None, None, {"passenger_count": 3}),
    "array_then_object": ((RAW + "],[" + RAW).encode(), "not_json", None, {}),
    "fraction_count": (good(passenger_count=2.5), None, None, {"passenger_count": None}),
    "number": (b"42", "not_json", None, {}),
    "null": (b"null", "not_json", None, {}),
    "array": (("[" + RAW + "]").encode(), "not_json", None, {}),
    "string": (b'"pickup"', "not_json", None, {}),
    "invalid_utf8": (RAW.replace('"a"', '"a\xff"').encode("latin-1"), "not_json", None, {}),
    "trailing_text": ((RAW + " x").encode(), "not_json", None, {}),
    "trailing_bracket": ((RAW + "]").encode(), "not_json", None, {}),
    "two_objects": ((RAW + RAW).encode(), "not_json", None, {}),
    "repeated_key": (RAW.replace('"passenger_count": 3', '"passenger_count": 3, "passenger_count": 2').encode(),
                     None, None, {"passenger_count": 2}),
    "bracket_in_text": (good(ride_id="a]b").decode().encode(), None, None, {"ride_id": "a]b"}),
    "zulu_time": (good(timestamp="2026-03-02T14:20:31Z"), None, None,
                  {"timestamp": datetime(2026, 3, 2, 14, 20, 31)}),
    "no_offset": (good(timestamp="2026-03-02T14:20:31"), None, None,
                  {"timestamp": datetime(2026, 3, 2, 14, 20, 31)}),
    "other_format": (good(timestamp="03/02/2026 14:20"), None, None, {"timestamp": None}),
    "date_only": (good(timestamp="2026-03-02"), None, None, {"timestamp": datetime(2026, 3, 2)}),
    "space_and_compact_offset": (good(timestamp="2026-03-02 19:50:31+0530"), None, None,
                                 {"timestamp": datetime(2026, 3, 2, 14, 20, 31)}),
    "empty_time": (good(timestamp=""), None, None, {"timestamp": None}),
    "status_kept_as_is": (good(ride_status=" Pickup​"), None, None, {"ride_status": " Pickup​"}),
    "numeric_status": (good(ride_status=3), None, None, {"ride_status": None}),
    "boolean_count": (good(passenger_count=True), None, None, {"passenger_count": None}),
    "huge_count": (good(passenger_count=10**30), None, None, {"passenger_count": None}),
}


@pytest.fixture(scope="module")
def decoded_cases(spark):
    rows = [(i, datetime(2026, 3, 2, 0, 0, i), "rides-live", payload)
            for i, (payload, *_rest) in enumerate(CASES.values())]
    df = decode(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    by_id = {r["message_id"]: r for r in df.collect()}
    return {name: by_id[i] for i, name in enumerate(CASES)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(decoded_cases, name):
    _, reason, missing, fields = CASES[name]
    row = decoded_cases[name]
    assert row["reason"] == reason
    assert row["missing_field"] == missing
    assert row["accepted"] == (reason is None)
    for key, value in fields.items():
        assert row[key] == value, key


def test_payload_time_is_utc(decoded_cases):
    assert decoded_cases["unchanged"]["timestamp"] == datetime(2026, 3, 2, 23, 4, 9, 250000)


def test_nan_is_kept(decoded_cases):
    assert decoded_cases["nan_latitude"]["latitude"] != decoded_cases["nan_latitude"]["latitude"]


def test_text_count_is_flagged(decoded_cases):
    assert decoded_cases["text_count"]["passenger_count_is_text"] is True
    assert not decoded_cases["unchanged"]["passenger_count_is_text"]


def test_array_fields_stay_in_the_jvm(spark):
    wrapped = spark.createDataFrame([(good(stops=[1, 2]),), ((RAW + "],[" + RAW).encode(),)], "data binary")
    assert [r[0] for r in wrapped.select(fast_decided(wrapped_payload(wrapped.data))).collect()] == [True, False]


def test_single_parse_per_plan(spark):
    df = decode(spark.createDataFrame([(1, datetime(2026, 3, 2), "rides-live", good())], ENVELOPE_SCHEMA))
    plan = df.where("accepted and ride_status = 'pickup'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 2  # the payload in an array and, if it holds "]", as a key's value
    assert plan.count("ArrowEvalPython") == 1
