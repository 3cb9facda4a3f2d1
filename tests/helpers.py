"""Comparison helpers for DataFrame results."""

from __future__ import annotations

import math

import pandas as pd


def to_rows(pdf: pd.DataFrame, key: list[str]) -> list[tuple]:
    pdf = pdf.copy()
    for c in pdf.columns:
        if isinstance(pdf[c].dtype, pd.DatetimeTZDtype):
            pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("datetime64[us]")
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    pdf = pdf.sort_values(key, na_position="first").reset_index(drop=True)
    return [tuple(r) for r in pdf.itertuples(index=False)]


def same_value(a, b, tol=1e-6) -> bool:
    na = a is None or (not isinstance(a, (list, tuple)) and bool(pd.isna(a)))
    nb = b is None or (not isinstance(b, (list, tuple)) and bool(pd.isna(b)))
    if isinstance(a, tuple) or isinstance(b, tuple):
        return tuple(a) == tuple(b)
    if na or nb:
        return na and nb
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    import datetime

    if isinstance(a, datetime.date) and not isinstance(a, datetime.datetime) and hasattr(b, "date"):
        return a == b.date()
    if isinstance(b, datetime.date) and not isinstance(b, datetime.datetime) and hasattr(a, "date"):
        return b == a.date()
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], tol=1e-6):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = to_rows(got, key), to_rows(want, key)
    assert len(g) == len(w), (len(g), len(w))
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(got.columns, rg, rw):
            assert same_value(a, b, tol), (i, c, a, b, rg, rw)
