"""Small helpers for one-row summaries and check tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    The frames are stacked with their own columns and folded by max, which
    keeps each column's single non-null value; no join is involved.
    """
    cols = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def unpivot(row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn the named columns of a one-row frame into (name, value) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS ({name_col}, {value_col})")
