"""Bag-of-rows comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append(("f", round(v, 4)))
        else:
            out.append(("v", v))
    return tuple(out)


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_bag(spark_result, duck_result, columns=None):
    """Both results hold the same rows, any order, floats within tolerance."""
    assert len(spark_result) == len(duck_result), (len(spark_result), len(duck_result))
    if Counter(_key(r) for r in spark_result) == Counter(_key(r) for r in duck_result):
        return
    # Fall back to sorted pairwise comparison with tolerance.
    def sort_key(r):
        return tuple((0, "") if _norm(v) is None else (1, str(_norm(v))[:12]) for v in r)

    a = sorted(spark_result, key=sort_key)
    b = sorted(duck_result, key=sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for i, (x, y) in enumerate(zip(ra, rb)):
            assert _close(x, y), f"column {columns[i] if columns else i}: {x!r} != {y!r}\n{ra}\n{rb}"
