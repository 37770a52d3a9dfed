"""Report jobs over the store sales feed.

The three store reports (total, monthly, weekday) read store-days: one row
per store and day with the summed quantity.  The other reports summarise the
cleaned sales records directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import aggregates as agg
from shelfcast.operators.joins import keep_items
from shelfcast.operators.quantiles import exact_percentiles
from shelfcast.functions.calendar import day_start
from shelfcast.operators.records import sales_records, store_days
from shelfcast.plans.features import SALES_RECORDS_SQL, STORE_DAYS_SQL, load_records
from shelfcast.session import checkpoint
from shelfcast.sources.tables import json_records, read_table

SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion",
                 "loaded_at"]
NUMERIC_SALES_COLUMNS = ["id", "store_nbr", "item_nbr", "unit_sales"]


def _store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_days(load_records(spark, tables_dir))


def _store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a store, as (datetime, location_id, quantity).

    The store reports sum these straight to their own grain: summing the
    store-days first would give the same totals with one more shuffle.
    """
    records = load_records(spark, tables_dir)
    return records.where(F.col("store_nbr").isNotNull()).select(
        day_start("date").alias("datetime"),
        F.col("store_nbr").cast("string").alias("location_id"),
        F.col("unit_sales").alias("quantity"))


def total_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per store over the whole history."""
    return agg.total_store_sales(_store_records(spark, tables_dir))


def monthly_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per store and calendar month."""
    return agg.monthly_store_sales(_store_records(spark, tables_dir))


def weekday_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per store and weekday, Monday first."""
    return agg.weekday_store_sales(_store_records(spark, tables_dir))


def store_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three store reports as JSON objects, one per report row.

    The store-days are computed once and checkpointed for the three reports.
    """
    days = checkpoint(_store_days(spark, tables_dir))
    parts = [
        ("total", agg.total_store_sales(days)),
        ("monthly", agg.monthly_store_sales(days)),
        ("weekday", agg.weekday_store_sales(days)),
    ]
    out = None
    for name, report in parts:
        rows = json_records(report).select(F.lit(name).alias("report"), "record")
        out = rows if out is None else out.unionByName(rows)
    return out


def missing_days_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: calendar days expected, present and missing in its series."""
    return agg.missing_days(_store_days(spark, tables_dir))


def daily_sales_and_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: total units and exact count of distinct items sold."""
    records = load_records(spark, tables_dir, ["id", "date", "item_nbr", "unit_sales"])
    return agg.daily_sales_and_items(records)


def store_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per store and item, most frequent first."""
    records = load_records(spark, tables_dir, ["id", "store_nbr", "item_nbr"])
    return agg.store_item_counts(records)


def dataset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview: date range and distinct items, stores, dates, pairs."""
    records = load_records(spark, tables_dir, ["id", "date", "store_nbr", "item_nbr"])
    return agg.dataset_extent(records)


def describe_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns.

    The columns are unpivoted to (column_name, value) rows; moments come from
    one grouped aggregation and the quartiles from the distributed exact
    percentile operator.
    """
    long = records.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    valid = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = valid.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_percentiles(valid, "column_name", "value", [0.25, 0.5, 0.75],
                                  ["p25", "p50", "p75"], groups_bound=len(columns)).drop("n")
    return (moments.join(quartiles, "column_name")
            .select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75",
                    "max"))


def describe_sales_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of the sales records."""
    return describe_columns(load_records(spark, tables_dir, NUMERIC_SALES_COLUMNS),
                            NUMERIC_SALES_COLUMNS)


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items with the largest total unit sales, ranked."""
    records = load_records(spark, tables_dir, ["id", "item_nbr", "unit_sales"])
    return agg.top_items(records, 10)


def keep_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales record of the ten best-selling items."""
    records = sales_records(read_table(spark, tables_dir, "store_sales"), SALES_COLUMNS)
    top = agg.top_items(records, 10)
    return keep_items(records, top, bound=10).select(*SALES_COLUMNS)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: how many sales records arrived late and how late.

    The delay is whole days from the business date to the arrival day; a
    record is late when it arrives more than one day after its date.  Late
    records still count in every total, which is why the streams keep no
    watermark.
    """
    records = load_records(spark, tables_dir, ["id", "date", "store_nbr", "loaded_at"])
    delays = records.where(F.col("store_nbr").isNotNull()).select(
        F.col("store_nbr").cast("string").alias("location_id"),
        F.datediff(F.to_date("loaded_at"), F.col("date")).alias("delay_days"))
    summary = delays.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_days") > 1).alias("late_records"),
        F.max("delay_days").alias("max_delay_days"))
    pct = exact_percentiles(delays, "location_id", "delay_days", [0.5, 0.95],
                            ["median_delay_days", "p95_delay_days"]).drop("n")
    return (summary.join(pct, "location_id")
            .withColumn("late_share", F.col("late_records") / F.col("records"))
            .select("location_id", "records", "late_records", "late_share",
                    "median_delay_days", "p95_delay_days", "max_delay_days"))


# --- the same results in DuckDB SQL ------------------------------------------

TOTAL_STORE_SALES_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT location_id, CAST(SUM(quantity) AS DOUBLE) AS quantity FROM store_days GROUP BY 1"""

MONTHLY_STORE_SALES_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT location_id, strftime(datetime, '%Y-%m') AS month_year,
       CAST(SUM(quantity) AS DOUBLE) AS quantity
FROM store_days GROUP BY 1, 2"""

WEEKDAY_STORE_SALES_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT location_id, CAST(isodow(datetime) - 1 AS BIGINT) AS day_of_week,
       dayname(datetime) AS day_name, CAST(SUM(quantity) AS DOUBLE) AS quantity
FROM store_days GROUP BY 1, 2, 3 ORDER BY location_id, day_of_week"""

MISSING_DAYS_PER_STORE_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT location_id,
       CAST(date_diff('day', min(datetime), max(datetime)) + 1 AS BIGINT) AS total_days_expected,
       CAST(count(DISTINCT datetime) AS BIGINT) AS actual_days_present,
       CAST(date_diff('day', min(datetime), max(datetime)) + 1 - count(DISTINCT datetime)
            AS BIGINT) AS missing_days
FROM store_days GROUP BY 1"""

DAILY_SALES_AND_ITEMS_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT date, CAST(COALESCE(SUM(unit_sales), 0) AS DOUBLE) AS unit_sales,
       CAST(count(DISTINCT item_nbr) AS BIGINT) AS item_count
FROM records GROUP BY 1"""

STORE_ITEM_COUNTS_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT store_nbr, item_nbr, CAST(count(*) AS BIGINT) AS record_count
FROM records WHERE store_nbr IS NOT NULL GROUP BY 1, 2
ORDER BY record_count DESC, store_nbr, item_nbr"""

DATASET_EXTENT_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT item_nbr) AS BIGINT) AS n_items,
       CAST(count(DISTINCT store_nbr) AS BIGINT) AS n_stores,
       CAST(count(DISTINCT date) AS BIGINT) AS n_dates,
       CAST(count(DISTINCT CASE WHEN store_nbr IS NOT NULL AND item_nbr IS NOT NULL
                                THEN (store_nbr, item_nbr) END) AS BIGINT) AS n_store_items,
       list_sort(list(DISTINCT store_nbr) FILTER (WHERE store_nbr IS NOT NULL)) AS stores
FROM records"""

DESCRIBE_SALES_COLUMNS_SQL = "WITH " + SALES_RECORDS_SQL + """,
long AS (
  UNPIVOT (SELECT CAST(id AS DOUBLE) AS id, CAST(store_nbr AS DOUBLE) AS store_nbr,
                  CAST(item_nbr AS DOUBLE) AS item_nbr, unit_sales FROM records)
  ON id, store_nbr, item_nbr, unit_sales INTO NAME column_name VALUE value
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1"""

TOP_ITEMS_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT item_nbr, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, item_nbr) AS INTEGER) AS rank
FROM (SELECT item_nbr, CAST(COALESCE(SUM(unit_sales), 0) AS DOUBLE) AS total_sales
      FROM records GROUP BY 1)
ORDER BY total_sales DESC, item_nbr LIMIT 10"""

LATE_DELIVERY_REPORT_SQL = "WITH " + SALES_RECORDS_SQL + """,
d AS (SELECT CAST(store_nbr AS VARCHAR) AS location_id,
             date_diff('day', date, CAST(loaded_at AS DATE)) AS delay_days
      FROM records WHERE store_nbr IS NOT NULL)
SELECT location_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(delay_days > 1) AS BIGINT) AS late_records,
       count_if(delay_days > 1) / count(*) AS late_share,
       quantile_cont(delay_days, 0.5) AS median_delay_days,
       quantile_cont(delay_days, 0.95) AS p95_delay_days,
       max(delay_days) AS max_delay_days
FROM d GROUP BY 1"""

KEEP_TOP_ITEMS_SQL = "WITH " + SALES_RECORDS_SQL + """,
top AS (
  SELECT item_nbr FROM (SELECT item_nbr, COALESCE(SUM(unit_sales), 0) AS t
                        FROM records GROUP BY 1)
  ORDER BY t DESC, item_nbr LIMIT 10
)
SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, loaded_at
FROM records WHERE item_nbr IN (SELECT item_nbr FROM top)"""
