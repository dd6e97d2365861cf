"""Helpers to compare a Spark result with an expected result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(x, digits) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff_results(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> str | None:
    """None when both tables hold the same rows (any order), else a short report."""
    if sorted(actual.columns) != sorted(expected.columns):
        return f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"
    cols = list(expected.columns)
    a = normalized_rows(actual, cols, digits)
    e = normalized_rows(expected, cols, digits)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            return f"first difference at sorted row {i}: {x} vs {y}"
    return None
