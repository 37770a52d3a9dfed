"""Feature-table jobs: daily and per-store series with calendar and history.

Each job reads the raw store sales feed from a folder of Parquet tables,
cleans it into sales records (one per id, NaN as null) and builds one table.
The feature tables are published (replacing the previous version) because
training, forecasting and the store reports read them later.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import calendar_features
from shelfcast.operators.records import all_store_days, sales_records, store_days
from shelfcast.operators.timeseries import fill_calendar, history_features
from shelfcast.session import table_path
from shelfcast.sources.tables import publish, read_table

STORE_FEATURE_COLUMNS = ["datetime", "location_id", "quantity", "day_of_week", "month",
                         "is_weekend", "lag_1", "lag_7", "rolling_mean_7"]
DAILY_FEATURE_COLUMNS = ["datetime", "total_sales", "day_of_week", "month", "is_weekend",
                         "lag_1", "lag_7", "rolling_mean_7"]
ANALYTICS_COLUMNS = ["datetime", "location_id", "quantity", "day_of_week", "month",
                     "is_weekend"]

# Columns of the feed the series need; pruning them before the de-duplicating
# shuffle keeps the shuffle narrow.
SERIES_INPUT = ["id", "date", "store_nbr", "unit_sales"]


# --- operators over records ------------------------------------------------

def daily_sales_features_from(records: DataFrame) -> DataFrame:
    """Dense all-store daily series with calendar fields, lags and 7-day mean."""
    daily = all_store_days(records)
    dense = fill_calendar(daily, [], "total_sales")
    return history_features(calendar_features(dense), [], "total_sales").select(
        *DAILY_FEATURE_COLUMNS)


def store_forecast_features_from(records: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Per-store series (sparse unless ``fill_gaps``) with calendar and history."""
    days = store_days(records)
    if fill_gaps:
        days = fill_calendar(days, ["location_id"], "quantity")
    features = history_features(calendar_features(days), ["location_id"], "quantity")
    return features.select(*STORE_FEATURE_COLUMNS)


def store_analytics_from(records: DataFrame) -> DataFrame:
    """Per-store days with calendar fields; nothing filled or dropped."""
    return calendar_features(store_days(records)).select(*ANALYTICS_COLUMNS)


def load_records(spark: SparkSession, tables_dir: str, columns=SERIES_INPUT) -> DataFrame:
    """Sales records of the store sales feed in ``tables_dir``."""
    return sales_records(read_table(spark, tables_dir, "store_sales"), columns)


# --- jobs -------------------------------------------------------------------

def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total unit sales per calendar day over all stores (null stores included)."""
    return all_store_days(load_records(spark, tables_dir))


def store_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total unit sales per store and calendar day."""
    return store_days(load_records(spark, tables_dir))


def daily_sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the dense daily feature table."""
    df = daily_sales_features_from(load_records(spark, tables_dir))
    return publish(spark, df, table_path(spark, "daily_sales_features"))


def store_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the per-store feature table, gaps left as they are."""
    df = store_forecast_features_from(load_records(spark, tables_dir))
    return publish(spark, df, table_path(spark, "store_forecast_features"))


def store_features_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-store feature table with missing days inserted as zero sales."""
    return store_forecast_features_from(load_records(spark, tables_dir), fill_gaps=True)


def store_analytics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the per-store daily analytics table the reports read."""
    df = store_analytics_from(load_records(spark, tables_dir))
    return publish(spark, df, table_path(spark, "store_analytics_table"))


def store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-store feature rows, computed without publishing."""
    return store_forecast_features_from(load_records(spark, tables_dir))


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature rows, computed without publishing."""
    return daily_sales_features_from(load_records(spark, tables_dir))


# --- the same results in DuckDB SQL ------------------------------------------

# Sales records: one row per id, NaN quantities as null.
SALES_RECORDS_SQL = """
records AS (
  SELECT id, date, store_nbr, item_nbr,
         CASE WHEN isnan(unit_sales) THEN NULL ELSE unit_sales END AS unit_sales,
         onpromotion, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn_ FROM store_sales)
  WHERE rn_ = 1
)"""

# Store-days: summed quantity per store and day, null stores dropped.
STORE_DAYS_SQL = SALES_RECORDS_SQL + """,
store_days AS (
  SELECT CAST(date AS TIMESTAMP) AS datetime, CAST(store_nbr AS VARCHAR) AS location_id,
         CAST(COALESCE(SUM(unit_sales), 0) AS DOUBLE) AS quantity
  FROM records WHERE store_nbr IS NOT NULL GROUP BY 1, 2
)"""

DAILY_TOTALS_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT CAST(date AS TIMESTAMP) AS datetime,
       CAST(COALESCE(SUM(unit_sales), 0) AS DOUBLE) AS total_sales
FROM records GROUP BY 1"""

STORE_DAILY_TOTALS_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT datetime, location_id, quantity FROM store_days"""

STORE_FORECAST_FEATURES_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT * FROM (
  SELECT datetime, location_id, quantity,
         CAST(isodow(datetime) - 1 AS BIGINT) AS day_of_week,
         CAST(month(datetime) AS BIGINT) AS month,
         CAST(CASE WHEN isodow(datetime) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
         lag(quantity, 1) OVER w AS lag_1,
         lag(quantity, 7) OVER w AS lag_7,
         CASE WHEN count(quantity) OVER w7 = 7 THEN avg(quantity) OVER w7 END AS rolling_mean_7
  FROM store_days
  WINDOW w AS (PARTITION BY location_id ORDER BY datetime),
         w7 AS (PARTITION BY location_id ORDER BY datetime
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL"""

STORE_FEATURES_GAP_FILLED_SQL = "WITH " + STORE_DAYS_SQL + """,
bounds AS (SELECT location_id, min(datetime) AS lo, max(datetime) AS hi
           FROM store_days GROUP BY 1),
calendar AS (
  SELECT location_id, CAST(d AS TIMESTAMP) AS datetime
  FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
),
dense AS (
  SELECT c.location_id, c.datetime, COALESCE(s.quantity, 0) AS quantity
  FROM calendar c LEFT JOIN store_days s USING (location_id, datetime)
)
SELECT * FROM (
  SELECT datetime, location_id, quantity,
         CAST(isodow(datetime) - 1 AS BIGINT) AS day_of_week,
         CAST(month(datetime) AS BIGINT) AS month,
         CAST(CASE WHEN isodow(datetime) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
         lag(quantity, 1) OVER w AS lag_1,
         lag(quantity, 7) OVER w AS lag_7,
         CASE WHEN count(quantity) OVER w7 = 7 THEN avg(quantity) OVER w7 END AS rolling_mean_7
  FROM dense
  WINDOW w AS (PARTITION BY location_id ORDER BY datetime),
         w7 AS (PARTITION BY location_id ORDER BY datetime
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL"""

DAILY_SALES_FEATURES_SQL = "WITH " + SALES_RECORDS_SQL + """,
daily AS (
  SELECT CAST(date AS TIMESTAMP) AS datetime,
         CAST(COALESCE(SUM(unit_sales), 0) AS DOUBLE) AS total_sales
  FROM records GROUP BY 1
),
calendar AS (
  SELECT CAST(d AS TIMESTAMP) AS datetime
  FROM (SELECT min(datetime) AS lo, max(datetime) AS hi FROM daily),
       LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
),
dense AS (
  SELECT c.datetime, COALESCE(d.total_sales, 0) AS total_sales
  FROM calendar c LEFT JOIN daily d USING (datetime)
)
SELECT * FROM (
  SELECT datetime, total_sales,
         CAST(isodow(datetime) - 1 AS BIGINT) AS day_of_week,
         CAST(month(datetime) AS BIGINT) AS month,
         CAST(CASE WHEN isodow(datetime) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
         lag(total_sales, 1) OVER w AS lag_1,
         lag(total_sales, 7) OVER w AS lag_7,
         CASE WHEN count(total_sales) OVER w7 = 7 THEN avg(total_sales) OVER w7 END
           AS rolling_mean_7
  FROM dense
  WINDOW w AS (ORDER BY datetime),
         w7 AS (ORDER BY datetime ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL"""

STORE_ANALYTICS_TABLE_SQL = "WITH " + STORE_DAYS_SQL + """
SELECT datetime, location_id, quantity,
       CAST(isodow(datetime) - 1 AS BIGINT) AS day_of_week,
       CAST(month(datetime) AS BIGINT) AS month,
       CAST(CASE WHEN isodow(datetime) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend
FROM store_days"""
