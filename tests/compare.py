"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        if hasattr(v, "tolist") and not isinstance(v.tolist(), (int, float, bool)):
            return ("l", tuple(v.tolist()))
        f = float(v)
        if math.isnan(f):
            return ("~",)
        return ("n", round(f, 6))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        if ts == ts.normalize():
            return ("d", ts.date().isoformat())
        return ("t", ts.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "tolist") and not isinstance(v, str):
        return ("l", tuple(v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(v))
    return ("v", v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(df.notna(), None)
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in r))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = rows_of(got), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:3]
