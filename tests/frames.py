"""Comparing a Spark result with an expected table as a bag of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _rows(records, columns, digits):
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in records),
        key=lambda t: repr(t),
    )


def spark_rows(df, digits: int = 9):
    return _rows([r.asDict(recursive=False) for r in df.collect()], df.columns, digits)


def pandas_rows(pdf: pd.DataFrame, columns, digits: int = 9, date_columns=()):
    records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    for rec in records:
        # pandas holds SQL dates as timestamps at midnight
        for c in date_columns:
            if isinstance(rec[c], (pd.Timestamp, dt.datetime)):
                rec[c] = rec[c].date()
    return _rows(records, columns, digits)


def assert_same_rows(df, expected: pd.DataFrame, digits: int = 9) -> None:
    """The Spark result and `expected` hold the same rows (column names and values)."""
    assert list(df.columns) == list(expected.columns), (df.columns, list(expected.columns))
    got = spark_rows(df, digits)
    dates = [f.name for f in df.schema.fields if f.dataType.typeName() == "date"]
    want = pandas_rows(expected, df.columns, digits, dates)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
