"""Projections and row filters written so that Catalyst can push them down.

Comparisons on plain columns against literals reach the Parquet reader as
pushed filters, so row groups outside a date window or store list are never
read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the listed columns, or every column not excluded."""
    skip = set(exclude)
    cols = list(keep) if keep is not None else [c for c in df.columns if c not in skip]
    return df.select(*cols)


def filter_date_range(df: DataFrame, col: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Rows with ``start <= col <= end``; either bound may be left open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def filter_members(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (a short literal list)."""
    return df.where(F.col(col).isin(list(values)))
