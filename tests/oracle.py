"""Row comparison between a Spark result and DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, (float, int)):
            out.append((0, f"{v:030.6f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((0, v.isoformat()))
        else:
            out.append((0, str(v)))
    return out


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool, rel: float = 1e-9):
    """Assert equal multisets (or sequences when ``ordered``) of rows."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        assert all(same_value(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
