"""Invoice numbers and parsed times do not depend on partitions or the session's zone."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import wall_time
from shelfcast.operators.invoices import assign_invoice_numbers
from shelfcast.operators.records import store_days


def test_many_wide_pending_invoices_get_consecutive_numbers(spark):
    pending = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("id"), F.lit("x").alias("status"), F.sha2(F.col("id").cast("string"), 256).alias("notes"),
        F.timestamp_seconds(F.col("id") * 7919 % 100_003).alias("created_at"))
    counters = spark.createDataFrame([(2017, 41)], "year int, last_number bigint")
    numbered, new = assign_invoice_numbers(pending, counters, dt.date(2017, 8, 1))
    order = Window.partitionBy(F.lit(1)).orderBy("created_at", "id")
    wrong = numbered.withColumn("expected", F.format_string("INV-2017-%05d", F.row_number().over(order) + 41)).filter(
        "invoice_number <> expected")
    assert numbered.count() == 300_000 and wrong.count() == 0
    assert new.first().last_number == 300_041


def test_texts_keep_their_wall_time_in_any_session_zone(spark):
    rows = spark.createDataFrame([("2017-03-12 02:30:00",), ("2017-11-05 01:30:00",), ("N/A",), (None,)], "at string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [row[0] for row in rows.select(wall_time(F.col("at"), "yyyy-MM-dd HH:mm:ss").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2017-03-12 02:30:00", "2017-11-05 01:30:00", None, None]


def test_daily_sums_are_equal_in_any_row_order(spark):
    sales = spark.range(20_000).select(F.lit(dt.date(2017, 1, 1)).alias("date"), (F.col("id") % 3).alias("store_nbr"),
                                       (F.rand(3) * 100).alias("unit_sales"))
    rows = sales.toPandas()
    sums = [{row.location_id: row.quantity for row in store_days(spark.createDataFrame(own).repartition(parts)).collect()}
            for own, parts in ((rows, 1), (rows.sample(frac=1, random_state=1), 7))]
    assert sums[0] == sums[1]
