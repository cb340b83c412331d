"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    """Collected rows, normalised like `rows_of` (NaN stays distinct from NULL)."""
    rows = [tuple(_norm(v) for v in row) for row in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, (float, int)) and not isinstance(e, bool):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(e, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6)
    return a == e


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
