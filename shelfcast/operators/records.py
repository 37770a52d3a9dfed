"""Sales records: the store sales feed with re-deliveries and NaN cleaned.

A record that was delivered more than once appears as identical rows sharing
an ``id``; every query counts it once.  A NaN quantity means "not measured"
and is treated as null, so sums skip it and all-missing groups sum to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_start


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exact_sum(value_col: str) -> Column:
    """Sum of a quantity, 0 when all are missing, the same in whatever order rows come.

    Doubles are added as decimals of ten places: their own sum would differ
    in its last bits from one file layout to another.  Quantities too large for
    that, from 10^18 on, are added as doubles.
    """
    exact = F.col(value_col).try_cast("decimal(28,10)")
    larger = F.sum(F.when(exact.isNull(), F.col(value_col)))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(larger, F.lit(0.0))


def sales_records(sales: DataFrame, columns: Sequence[str] | None = None,
                  id_col: str = "id", value_col: str = "unit_sales") -> DataFrame:
    """One row per record id, with NaN quantities as null.

    Copies are identical, so any survivor will do.  ``columns`` prunes the
    feed before the de-duplicating shuffle, which is keyed on the record id
    and therefore free of store or item skew.
    """
    cols = list(columns) if columns is not None else sales.columns
    if id_col not in cols:
        cols = [id_col, *cols]
    deduped = sales.select(*cols).dropDuplicates([id_col])
    if value_col in cols:
        deduped = deduped.withColumn(value_col, nan_to_null(value_col))
    return deduped


def store_days(records: DataFrame, date_col: str = "date", store_col: str = "store_nbr",
               value_col: str = "unit_sales") -> DataFrame:
    """Per store and day: the summed quantity (0 when all are missing).

    Output columns: ``datetime`` (midnight), ``location_id`` (the store number
    as text), ``quantity``.  Records without a store are dropped.  The
    aggregation is partial per task before its shuffle, so a hot store costs
    one row per day and task, never its raw rows.
    """
    return (records.where(F.col(store_col).isNotNull())
            .groupBy(day_start(date_col).alias("datetime"),
                     F.col(store_col).cast("string").alias("location_id"))
            .agg(exact_sum(value_col).alias("quantity")))


def all_store_days(records: DataFrame, date_col: str = "date",
                   value_col: str = "unit_sales", out: str = "total_sales") -> DataFrame:
    """Per day over all records, null stores included: the summed quantity."""
    return (records.groupBy(day_start(date_col).alias("datetime"))
            .agg(exact_sum(value_col).alias(out)))
