"""Comparing result rows independent of order and of value representation."""

from __future__ import annotations

import collections
import datetime as dt
import decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(got, want, limit: int = 5) -> None:
    g, w = bag(got), bag(want)
    if g != w:
        extra = list((g - w).elements())[:limit]
        missing = list((w - g).elements())[:limit]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())}; extra {extra}; missing {missing}")
