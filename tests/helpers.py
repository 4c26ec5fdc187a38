"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of tuples, floats rounded, for order-free comparison."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)
