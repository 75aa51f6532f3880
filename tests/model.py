"""A small, obviously-correct Python model of the averaging job, for tests.

It processes records one at a time, the way a per-partition stream processor
does, and is compared with the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MINUTE_US = 60_000_000
_INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")


class _Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs), parse_constant=_no_constants)


def _bind(value):
    if value is None:
        return 0
    if isinstance(value, bool):
        raise _Reject
    if isinstance(value, int):
        if INT_MIN <= value <= INT_MAX:
            return value
        raise _Reject
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            raise _Reject
        t = math.trunc(value)
        if INT_MIN <= t <= INT_MAX:
            return t
        raise _Reject
    if isinstance(value, str):
        if all(ord(c) <= 32 for c in value):
            return 0
        if _INTEGER_TEXT.fullmatch(value):
            v = int(value)
            if INT_MIN <= v <= INT_MAX:
                return v
        raise _Reject
    raise _Reject  # objects and arrays


def decode_payload(text):
    """(temperature, humidity, reason) of a payload given as text or None."""
    if text is None:
        return None, None, "null_payload"
    stripped = text.lstrip(" \t\r\n")
    try:
        parsed, _ = _DECODER.raw_decode(stripped)
    except (ValueError, RecursionError):
        return None, None, "malformed"
    if not (isinstance(parsed, tuple) and parsed[0] == "object"):
        return None, None, "malformed"
    pairs = parsed[1]
    if any(name not in ("temperature", "humidity") for name, _ in pairs):
        return None, None, "unknown_field"
    last = {}
    for name, value in pairs:
        last[name] = value
    try:
        return _bind(last.get("temperature")), _bind(last.get("humidity")), None
    except _Reject:
        return None, None, "bad_value"


def text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def micros(ts):
    """Epoch microseconds of an aware or UTC datetime."""
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def distinct_records(rows, topic="temperatures"):
    seen = {}
    for r in rows:
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["partition"], r["offset"]), r)
    return [seen[k] for k in sorted(seen)]


def judge(rows, window_us=MINUTE_US, grace_us=MINUTE_US, topic="temperatures"):
    """Keyed readings with window, stream time and acceptance, in (partition, offset) order."""
    out = []
    stream = {}
    for r in distinct_records(rows, topic):
        t, h, reason = decode_payload(text(r["value"]))
        if reason is not None or r["key"] is None:
            continue
        us = micros(r["timestamp"])
        start = us - (us % window_us)
        p = r["partition"]
        stream[p] = max(stream.get(p, us), us)
        out.append(
            {
                "partition": p,
                "offset": r["offset"],
                "key": text(r["key"]),
                "event_us": us,
                "temperature": t,
                "start_us": start,
                "end_us": start + window_us,
                "stream_us": stream[p],
                "accepted": start + window_us > stream[p] - grace_us,
            }
        )
    return out


def trunc_avg(s, c):
    if c == 0:
        return 0.0
    q = abs(s) // abs(c)
    return float(q if (s >= 0) == (c > 0) else -q)


def window_average(judged, by_partition=False):
    acc = defaultdict(lambda: [0, 0])
    for r in judged:
        if not r["accepted"]:
            continue
        k = ((r["partition"],) if by_partition else ()) + (r["key"], r["start_us"])
        acc[k][0] += r["temperature"]
        acc[k][1] += 1
    return {k: (s, c, trunc_avg(s, c)) for k, (s, c) in acc.items()}


def average_updates(judged):
    acc = defaultdict(lambda: [0, 0])
    out = {}
    for r in judged:
        if not r["accepted"]:
            continue
        k = (r["partition"], r["key"], r["start_us"])
        acc[k][0] += r["temperature"]
        acc[k][1] += 1
        s, c = acc[k]
        out[(r["partition"], r["offset"])] = (s, c, trunc_avg(s, c))
    return out
