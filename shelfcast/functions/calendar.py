"""Calendar expressions shared by the feature, report and forecast tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names, Monday first, indexed by ``weekday()`` (Monday = 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_start(col: Column | str) -> Column:
    """Midnight of the day of a date or timestamp, as a zone-less timestamp."""
    return F.to_date(col).cast("timestamp_ntz")


def day_of_week(col: Column | str) -> Column:
    """0 for Monday through 6 for Sunday, as bigint."""
    return F.weekday(col).cast("long")


def day_name(col: Column | str) -> Column:
    """English name of the weekday."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.weekday(col) + 1)


def month_label(col: Column | str) -> Column:
    """The month as ``yyyy-MM`` text."""
    return F.date_format(col, "yyyy-MM")


def calendar_features(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Add ``day_of_week`` (Monday 0), ``month`` and ``is_weekend`` as bigint."""
    dow = day_of_week(ts)
    return (df.withColumn("day_of_week", dow)
              .withColumn("month", F.month(ts).cast("long"))
              .withColumn("is_weekend", F.when(dow >= 5, 1).otherwise(0).cast("long")))


def wall_time(text: Column, fmt: str) -> Column:
    """Zone-less timestamp of a text in ``fmt``, null if it has another form.

    The text is read as UTC and counted from the epoch, so the session's time
    zone and its clock changes play no part.
    """
    read = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} xx"))
    seconds = F.unix_micros(read).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
