"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def as_bag(rows) -> list:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)
