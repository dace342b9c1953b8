"""Compare a Spark DataFrame with the result of reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("customers", "acq_orders", "activity", "activity_feed", "customer_feed")


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm_column(col: pd.Series) -> pd.Series:
    """Render a column as comparable text: numbers as rounded floats, dates as
    ISO text, timestamps without zone, lists as tuples, nulls as one marker."""
    if pd.api.types.is_bool_dtype(col) or pd.api.types.is_numeric_dtype(col):
        num = pd.to_numeric(col, errors="coerce").astype("float64").round(8)
        out = num.map(repr)
        return out.where(num.notna(), "<null>")
    if pd.api.types.is_datetime64_any_dtype(col):
        c = col.dt.tz_convert(None) if getattr(col.dt, "tz", None) is not None else col
        out = c.map(
            lambda v: "<null>" if v is pd.NaT else (v.strftime("%Y-%m-%d") if v.time() == dt.time(0) else v.isoformat())
        )
        return out.where(c.notna(), "<null>")

    def one(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return "<null>"
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
            return v.strftime("%Y-%m-%d") if v.time() == dt.time(0) else v.isoformat()
        if isinstance(v, dt.date):
            return v.isoformat()
        if isinstance(v, (bool,)):
            return repr(float(v))
        if isinstance(v, (int, float)):
            return repr(round(float(v), 8))
        if hasattr(v, "tolist"):
            return repr(tuple(v.tolist()))
        if isinstance(v, (list, tuple)):
            return repr(tuple(v))
        return "s:" + str(v)

    return col.map(one)


def _normalised(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_column(df[c]) for c in cols})
    return out.sort_values(list(cols), kind="mergesort").reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns=None) -> None:
    """Same multiset of rows; numbers compared after rounding to 8 places."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    cols = columns or list(spark_pdf.columns)
    assert len(spark_pdf) == len(ref_pdf), f"row count {len(spark_pdf)} != {len(ref_pdf)}"
    a = _normalised(spark_pdf, cols)
    b = _normalised(ref_pdf, cols)
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} differing rows, first: {a[diff].head(3).values.tolist()} vs {b[diff].head(3).values.tolist()}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect through Arrow (the session enables it in the tests)."""
    return df.toPandas()
