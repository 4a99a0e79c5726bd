"""Plain-Python statements of the decoding and watermark rules, row by row.

They serve as brute-force versions for the tests: slow, obvious, and
independent of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")
EVENT_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?\Z")


def _no_constants(x):
    raise ValueError(x)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(value: bytes | None):
    """``(reason, fields)`` for one payload; fields only when valid."""
    if value is None or len(value) == 0:
        return "undecodable", None
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_constant=_no_constants, parse_float=Decimal, object_pairs_hook=_unique_keys)
    except (UnicodeDecodeError, ValueError):
        return "undecodable", None
    if not isinstance(doc, dict):
        return "undecodable", None
    u = doc.get("user_id")
    if u is None:
        return "user_id_missing", None
    if isinstance(u, bool) or not isinstance(u, (int, Decimal, str)):
        return "user_id_invalid", None
    if isinstance(u, str) and not NUMBER.match(u):
        return "user_id_invalid", None
    d = Decimal(str(u)) if not isinstance(u, int) else Decimal(u)
    if d != d.to_integral_value() or not (-(2**31) <= d <= 2**31 - 1):
        return "user_id_invalid", None
    out = {"user_id": int(d)}
    p = doc.get("postcode")
    if p is None:
        return "postcode_missing", None
    if not isinstance(p, str):
        return "postcode_invalid", None
    out["postcode"] = p
    t = doc.get("timestamp")
    if t is None:
        return "timestamp_missing", None
    m = EVENT_TIME.match(t) if isinstance(t, str) else None
    if not m:
        return "timestamp_invalid", None
    try:
        base = dt.datetime(*(int(m[i]) for i in range(1, 7)), tzinfo=dt.timezone.utc)
    except ValueError:
        return "timestamp_invalid", None
    out["timestamp"] = base + dt.timedelta(milliseconds=int((m[8] or "0")[:3].ljust(3, "0")))
    w = doc.get("webpage")
    if w is None:
        return "webpage_missing", None
    if not isinstance(w, str):
        return "webpage_invalid", None
    out["webpage"] = w
    return "valid", out


def watermarks(valid: list[tuple], delay_s: int = 5):
    """For ``(log_time, partition, offset, event_time)`` rows: the watermark each meets, in arrival order."""
    out = {}
    largest = None
    for lt, tp, off, ts in sorted(valid):
        out[(tp, off)] = None if largest is None else largest - dt.timedelta(seconds=delay_s)
        largest = ts if largest is None or ts > largest else largest
    return out, largest
