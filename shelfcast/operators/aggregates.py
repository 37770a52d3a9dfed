"""Grouped summaries of sales: store reports, per-day counts, extents, gaps.

All groupings are exact.  Each runs as a partial aggregation inside the scan
tasks followed by one shuffle of the partial rows, so a hot store or item
costs one partial row per task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_name, day_of_week, month_label


def _total(value_col: str):
    return F.coalesce(F.sum(value_col), F.lit(0.0)).cast("double").alias(value_col)


def total_store_sales(days: DataFrame, key: str = "location_id",
                      value_col: str = "quantity") -> DataFrame:
    """Quantity per store over the whole history (0 when all are missing).

    ``days`` may be store-days or the records themselves: a sum of daily sums
    equals the sum of the records, so the store-day step can be skipped.
    """
    return days.groupBy(key).agg(_total(value_col))


def monthly_store_sales(days: DataFrame, key: str = "location_id",
                        time_col: str = "datetime", value_col: str = "quantity") -> DataFrame:
    """Quantity per store and ``yyyy-MM`` month."""
    return (days.groupBy(F.col(key), month_label(time_col).alias("month_year"))
            .agg(_total(value_col)))


def weekday_store_sales(days: DataFrame, key: str = "location_id",
                        time_col: str = "datetime", value_col: str = "quantity") -> DataFrame:
    """Quantity per store and weekday, Monday first, with the English day name."""
    return (days.groupBy(F.col(key), day_of_week(time_col).alias("day_of_week"),
                         day_name(time_col).alias("day_name"))
            .agg(_total(value_col))
            .orderBy(key, "day_of_week"))


def missing_days(days: DataFrame, keys: Sequence[str] = ("location_id",),
                 time_col: str = "datetime") -> DataFrame:
    """Per series: days from first to last inclusive, days present, days missing."""
    d = F.to_date(time_col)
    out = days.groupBy(*keys).agg(
        (F.datediff(F.max(d), F.min(d)) + 1).cast("long").alias("total_days_expected"),
        F.count_distinct(d).alias("actual_days_present"))
    return out.withColumn("missing_days",
                          F.col("total_days_expected") - F.col("actual_days_present"))


def daily_sales_and_items(records: DataFrame, date_col: str = "date",
                          value_col: str = "unit_sales", item_col: str = "item_nbr"
                          ) -> DataFrame:
    """Per date: summed quantity (0 when all missing) and exact distinct items."""
    return records.groupBy(date_col).agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).cast("double").alias(value_col),
        F.count_distinct(item_col).alias("item_count"))


def store_item_counts(records: DataFrame, store_col: str = "store_nbr",
                      item_col: str = "item_nbr") -> DataFrame:
    """Records per store and item, most frequent first."""
    return (records.where(F.col(store_col).isNotNull())
            .groupBy(store_col, item_col).agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy(F.desc("record_count"), store_col, item_col))


def dataset_extent(records: DataFrame, date_col: str = "date", store_col: str = "store_nbr",
                   item_col: str = "item_nbr") -> DataFrame:
    """One row: first and last date and exact distinct counts.

    The store list is bounded by the number of stores, which is small
    compared with the records it summarises.  It collects DISTINCT stores, so
    that they share the hash aggregation of the counts: a plain ``collect_set``
    beside distinct counts makes Spark sort every record in each task.
    """
    stores = F.expr(f"collect_list(DISTINCT `{store_col}`)")
    return records.agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(item_col).alias("n_items"),
        F.count_distinct(store_col).alias("n_stores"),
        F.count_distinct(date_col).alias("n_dates"),
        F.count_distinct(store_col, item_col).alias("n_store_items"),
        F.sort_array(stores).alias("stores"))


def top_items(records: DataFrame, k: int = 10, item_col: str = "item_nbr",
              value_col: str = "unit_sales") -> DataFrame:
    """The ``k`` items with the largest summed quantity; ties to the smaller item.

    The sum is a shuffle of partial sums; the top-k is a bounded
    ``TakeOrderedAndProject``, never a global sort.
    """
    totals = records.groupBy(item_col).agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).cast("double").alias("total_sales"))
    top = totals.orderBy(F.desc("total_sales"), F.asc(item_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc(item_col)))
    return top.withColumn("rank", rank.cast("int"))
