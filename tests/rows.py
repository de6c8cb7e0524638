"""Row normalisation for comparing results of two engines."""

from __future__ import annotations

import datetime
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (order-insensitive comparison)."""
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)
