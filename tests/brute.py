"""Brute-force Python versions of the message queries, for tests.

They read the stored envelopes with pyarrow and follow the query
definitions literally, one message at a time, sharing no code with the
library.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

REQUIRED = ("ride_id", "timestamp", "ride_status", "passenger_count")
EPOCH = datetime(1970, 1, 1)


def messages(folder: str, subscription: str = "rides-live") -> dict[int, tuple[datetime, bytes]]:
    table = pq.read_table(f"{folder}/ride_messages.parquet").to_pylist()
    out = {}
    for row in table:
        if row["subscription"] == subscription:
            pt = row["publish_time"].astimezone(timezone.utc).replace(tzinfo=None)
            out[row["message_id"]] = (pt, row["data"])
    return out


def parse_ts(text):
    if not isinstance(text, str):
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?", text):
        return None
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def as_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        number = int(value)
        return number if -(2**63) <= number < 2**63 else None
    return None


def as_double(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def decode(data: bytes):
    """(verdict, missing, record dict or None, parsed object or None)."""
    try:
        obj = json.loads(bytes(data).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None, None, None
    if not isinstance(obj, dict):
        return "not_json", None, None, None
    missing = next((k for k in REQUIRED if k not in obj), None)
    rec = {
        "ride_id": obj.get("ride_id") if isinstance(obj.get("ride_id"), str) else None,
        "timestamp": parse_ts(obj.get("timestamp")),
        "ride_status": obj.get("ride_status") if isinstance(obj.get("ride_status"), str) else None,
        "passenger_count": as_int(obj.get("passenger_count")),
    }
    if missing:
        return "missing_field", missing, rec, obj
    return None, None, rec, obj


def decoded(folder: str, subscription: str = "rides-live"):
    out = {}
    for mid, (pt, data) in messages(folder, subscription).items():
        verdict, missing, rec, obj = decode(data)
        out[mid] = (pt, verdict, missing, rec, obj)
    return out


def kept(folder: str, subscription: str = "rides-live"):
    """message_id -> (publish_time, record) for accepted pickups and dropoffs."""
    return {
        mid: (pt, rec)
        for mid, (pt, verdict, _, rec, _) in decoded(folder, subscription).items()
        if verdict is None and rec["ride_status"] in ("pickup", "dropoff")
    }


def window_start(t: datetime, seconds: int = 3600) -> datetime:
    micros = (t - EPOCH) // timedelta(microseconds=1)
    width = seconds * 1_000_000
    return EPOCH + timedelta(microseconds=micros - micros % width)


def status_counts(folder: str, deduplicate: bool, seconds: int = 3600, subscription: str = "rides-live"):
    groups = defaultdict(list)
    for mid, (pt, rec) in kept(folder, subscription).items():
        groups[(window_start(pt, seconds), rec["ride_status"])].append((pt, mid, rec))
    rows = []
    for (ws, status), recs in groups.items():
        n = len({r[2]["ride_id"] for r in recs}) if deduplicate else len(recs)
        rows.append((status, n, ws, ws + timedelta(seconds=seconds)))
    return rows


def passenger_sum(folder: str, deduplicate: bool, seconds: int = 3600):
    groups = defaultdict(list)
    for mid, (pt, rec) in kept(folder).items():
        if rec["ride_status"] == "pickup":
            groups[window_start(pt, seconds)].append((pt, mid, rec))
    rows = []
    for ws, recs in groups.items():
        if deduplicate:
            firsts = {}
            for pt, mid, rec in sorted(recs, key=lambda r: (r[0], r[1])):
                firsts.setdefault(rec["ride_id"], rec)
            chosen = list(firsts.values())
        else:
            chosen = [r[2] for r in recs]
        values = [r["passenger_count"] for r in chosen if r["passenger_count"] is not None]
        rows.append((sum(values) if values else None, ws, ws + timedelta(seconds=seconds)))
    return rows


def dedup_across_windows(folder: str, horizon: int = 3600):
    by_key = defaultdict(list)
    for mid, (pt, rec) in kept(folder).items():
        by_key[(rec["ride_id"], rec["ride_status"])].append((pt, mid))
    counts = defaultdict(lambda: [0, 0])
    for (_, status), recs in by_key.items():
        recs.sort()
        for i, (pt, mid) in enumerate(recs):
            repeat = any(pt - earlier <= timedelta(seconds=horizon) for earlier, _ in recs[:i])
            counts[(window_start(pt), status)][1 if repeat else 0] += 1
    return [(s, ws, ws + timedelta(hours=1), c, d) for (ws, s), (c, d) in counts.items() if c > 0]


def rejects(folder: str, subscription: str = "rides-live"):
    return [
        (mid, pt, verdict, missing)
        for mid, (pt, verdict, missing, _, _) in decoded(folder, subscription).items()
        if verdict is not None
    ]


def event_time_counts(folder: str, grace: float = 20, pickups_only: bool = False):
    groups = defaultdict(list)
    for mid, (pt, rec) in kept(folder).items():
        ts = rec["timestamp"]
        if ts is None or (pickups_only and rec["ride_status"] != "pickup"):
            continue
        ws = window_start(ts)
        if pt < ws + timedelta(hours=1) + timedelta(seconds=grace):
            groups[(ws, rec["ride_status"])].append((ts, pt, mid, rec))
    out = {}
    for key, recs in groups.items():
        firsts = {}
        for ts, pt, mid, rec in sorted(recs, key=lambda r: (r[0], r[1], r[2])):
            firsts.setdefault(rec["ride_id"], rec)
        out[key] = list(firsts.values())
    return out


def hourly(folder: str):
    counts = {(r[2], r[0]): r[1] for r in status_counts(folder, True)}
    sums = {r[1]: r[0] for r in passenger_sum(folder, True)}
    hours = {ws for ws, _ in counts}
    return [(ws, ws + timedelta(hours=1), counts.get((ws, "pickup"), 0), counts.get((ws, "dropoff"), 0),
             sums.get(ws)) for ws in hours]


def verdicts(folder: str, subscription: str = "rides-live"):
    return decoded(folder, subscription)
