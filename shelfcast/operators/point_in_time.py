"""Series as they were known at the time, rebuilt from records' arrival times.

A day's total changes whenever another of its records arrives.  Each total is
kept as a version that holds from one arrival to the next.  A day of the series
then looks up the versions of the few days before it that hold at its own due
moment, by position in the series; no record meets every later day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.records import exact_sum


def known_from(date: Column, arrived: Column, delay_days: int) -> Column:
    """The first series day whose due moment, midnight ``delay_days`` later, comes after the arrival.

    Never before the record's own date; null if the record has not arrived.
    """
    return F.greatest(date, F.date_sub(F.to_date(arrived), delay_days - 1)) + F.when(arrived.isNull(), None).otherwise(0)


def day_versions(records: DataFrame, delay_days: int = 2) -> DataFrame:
    """Each store-day's total, once for every time that it changed.

    ``records`` has ``date``, ``store_nbr``, ``unit_sales`` and ``loaded_at``.
    A version holds for the series days ``valid_from`` to before ``valid_to``
    (null: for good).  ``final_quantity`` is the day's total over all records,
    and ``place`` its number in the store's series.
    """
    day = [F.col("store_nbr").cast("string").alias("location_id"), F.to_date("date").alias("day")]
    start = known_from(F.to_date("date"), F.col("loaded_at"), delay_days).alias("valid_from")
    arrivals = records.filter("store_nbr is not null").groupBy(*day, start).agg(exact_sum("unit_sales").alias("added"))
    in_order = Window.partitionBy("location_id", "day").orderBy(F.col("valid_from").asc_nulls_last())
    versions = arrivals.select(
        "location_id", "day", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        _decimal_total(in_order).alias("quantity"),
        _decimal_total(Window.partitionBy("location_id", "day")).alias("final_quantity"))
    return versions.withColumn("place", F.dense_rank().over(Window.partitionBy("location_id").orderBy("day")))


def _decimal_total(window) -> Column:
    """Sum of ``added`` without the rounding of doubles, whatever the order."""
    return F.coalesce(F.sum(F.col("added").try_cast("decimal(28,10)")).over(window).cast("double"), F.sum("added").over(window))


def known_history(versions: DataFrame, rows: int = 8) -> DataFrame:
    """For each store and day that was known when due: the newest ``rows`` quantities known then, newest first.

    Days on which fewer were known are left out.  Returns ``location_id``,
    ``day``, ``known`` (array of ``day``, ``quantity``) and ``final_quantity``.
    """
    by_arrival = Window.partitionBy("location_id").orderBy("valid_from").rangeBetween(Window.unboundedPreceding, 0)
    firsts = versions.filter("valid_from is not null").groupBy("location_id", "day", "place", "final_quantity").agg(
        F.min("valid_from").alias("valid_from"))
    # Days up to this one that had not arrived yet: the look back must reach as much further.
    counted = firsts.withColumn("arrived", F.count("*").over(by_arrival))
    due = counted.filter("valid_from = day").withColumn("missing", F.col("place") - F.col("arrived"))
    back = F.sequence(F.greatest(F.col("place") - F.col("missing") - (rows - 1), F.lit(1)), F.col("place"))
    wanted = due.select("location_id", F.col("day").alias("due_day"), F.col("final_quantity").alias("due_final"), F.explode(back).alias("place"))
    held = (F.col("valid_from") <= F.col("due_day")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("due_day")))
    found = wanted.join(versions, ["location_id", "place"]).filter(held)
    history = found.groupBy("location_id", F.col("due_day"), "due_final").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("day", "quantity")), asc=False), 1, rows).alias("known"))
    return history.filter(F.size("known") == rows).select(
        "location_id", F.col("due_day").alias("day"), "known", F.col("due_final").alias("final_quantity"))
