"""Helpers to compare a Spark result with expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "acquisitions", "cohorts", "trial_files", "trial_samples", "run_materials", "followup_samples", "followup_materials"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return tuple(_norm(x) for x in v) if isinstance(v, list) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) if not (v is pd.NaT) else None for v in rec))
    return out


def spark_rows(df, cols) -> list[tuple]:
    pdf = df.select(*cols).toPandas()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pdf[c].astype("object")
    return rows_of(pdf, cols)


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    import datetime as _dt

    if isinstance(a, _dt.datetime) != isinstance(b, _dt.datetime) and all(isinstance(x, _dt.date) for x in (a, b)):
        a = a.date() if isinstance(a, _dt.datetime) else a
        b = b.date() if isinstance(b, _dt.datetime) else b
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], key_len: int):
    def key(r):
        return tuple((x is None, str(x)) for x in r[:key_len])

    got = sorted(got, key=key)
    want = sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
