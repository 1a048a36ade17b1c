"""Order-insensitive comparison of Spark results with pandas or DuckDB results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, (int, float)) else (2, float(x)) for x in row)


def rows_of(df_or_rows, columns):
    if hasattr(df_or_rows, "collect"):
        rows = [tuple(r[c] for c in columns) for r in df_or_rows.collect()]
    elif isinstance(df_or_rows, pd.DataFrame):
        rows = [tuple(r) for r in df_or_rows[columns].itertuples(index=False)]
    else:
        rows = [tuple(r) for r in df_or_rows]
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, columns, rel=1e-9, abs_=1e-9):
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"
