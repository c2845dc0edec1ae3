"""Helpers for comparing result rows independently of order."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    return value


def rows_of(df) -> list[tuple]:
    """Rows as sorted tuples (order-free comparison; floats rounded)."""
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)
