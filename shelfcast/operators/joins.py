"""Enrichment joins: dimensions, store traffic, oil prices, holidays, top items.

Every join here is a left equi-join that keeps each fact row.  Which side is
broadcast is left to Spark, which knows the sizes at run time and splits the
skewed partitions of a hot store or item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.timeseries import series_window

def join_dimensions(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each ``(dimension, keys)`` in turn.

    A key listed k times in a dimension yields k rows; an unmatched or null
    key keeps the fact row with nulls.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, on=list(keys), how="left")
    return out


def forward_fill_prices(dates: DataFrame, prices: DataFrame, date_col: str = "date",
                        value_col: str = "dcoilwtico") -> DataFrame:
    """Latest known price for each fact date, carried over gaps.

    ``dates`` holds the distinct fact dates.  A price counts only on a date
    that also has facts; its value is carried to later fact dates until a
    new one appears.  The window runs over one row per calendar day, so its
    single partition is bounded by the calendar, not by the data.
    """
    known = prices.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)) \
        .select(date_col, value_col)
    joined = dates.join(known, on=date_col, how="left")
    w = series_window([], date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(date_col, F.last(value_col, ignorenulls=True).over(w).alias(value_col))


def collapse_holidays(holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per date of holidays not transferred away.

    ``type`` and ``locale`` are the smallest non-null values of the date,
    chosen separately; null when all are null.
    """
    kept = holidays.where(F.col("transferred") == F.lit(False))
    return kept.groupBy(date_col).agg(F.min("type").alias("type"),
                                      F.min("locale").alias("locale"))


def flag_holidays(dates: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """``is_holiday`` 1 on dates with a non-transferred holiday, else 0."""
    hol = (holidays.where(F.col("transferred") == F.lit(False))
           .select(date_col).distinct().withColumn("_h", F.lit(1)))
    return (dates.join(hol, on=date_col, how="left")
            .withColumn("is_holiday", F.coalesce(F.col("_h"), F.lit(0)).cast("long"))
            .drop("_h"))


def keep_items(records: DataFrame, items: DataFrame, item_col: str = "item_nbr",
               bound: int | None = None) -> DataFrame:
    """Records whose item is in ``items`` (a semi-join; no rows multiply).

    ``bound`` states a proven row limit of ``items`` (such as a top-k), which
    lets the item list be broadcast without counting it first.
    """
    keys = items.select(item_col)
    small = F.broadcast(keys) if bound is not None else keys
    return records.join(small, on=item_col, how="left_semi")
