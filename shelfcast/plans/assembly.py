"""Dataset assembly: enrich sales records with items, stores, prices, traffic
and holidays, then slice the working sample of chosen stores and dates.

Slicing filters are applied to the raw feed before de-duplication (copies of
a record are identical, so this is exact), which lets Parquet skip row groups
outside the window.  The oil-price fill runs over all sales dates first,
because a price carried into the window may come from before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import (
    collapse_holidays as collapse_holidays_op,
    flag_holidays as flag_holidays_op,
    forward_fill_prices,
    join_dimensions,
)
from shelfcast.operators.filters import filter_date_range, filter_members, select_columns
from shelfcast.operators.records import sales_records
from shelfcast.plans.features import SALES_RECORDS_SQL
from shelfcast.session import table_path
from shelfcast.sources.tables import publish, read_csv, read_table, write_csv

SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion",
                 "loaded_at"]
SAMPLE_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "cluster", "state",
                  "is_holiday"]

# The working sample: first half of 2017 for stores 1, 2 and 3.
SAMPLE_START = dt.date(2017, 1, 1)
SAMPLE_END = dt.date(2017, 6, 30)
SAMPLE_STORES = (1, 2, 3)


def _records(spark: SparkSession, tables_dir: str, columns=SALES_COLUMNS) -> DataFrame:
    return sales_records(read_table(spark, tables_dir, "store_sales"), columns)


def _sales_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_sales").select("date").distinct()


def join_item_store_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales record with its item and store attributes (left joins)."""
    products = read_table(spark, tables_dir, "products").select(
        "item_nbr", "family", "class", "perishable")
    stores = read_table(spark, tables_dir, "stores").select(
        "store_nbr", "city", "state", "type", "cluster")
    out = join_dimensions(_records(spark, tables_dir),
                          [(products, ["item_nbr"]), (stores, ["store_nbr"])])
    return out.select(*SALES_COLUMNS, "family", "class", "perishable", "city", "state",
                      "type", "cluster")


def store_traffic_per_day(traffic: DataFrame) -> DataFrame:
    """Receipts per (date, store); repeated copies of a store-day count once."""
    return traffic.select("date", "store_nbr", "transactions").dropDuplicates(
        ["date", "store_nbr"])


def join_store_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales record with its store's receipt count for the day."""
    traffic = store_traffic_per_day(read_table(spark, tables_dir, "store_traffic"))
    records = _records(spark, tables_dir, ["id", "date", "store_nbr", "item_nbr",
                                           "unit_sales"])
    out = records.join(traffic, on=["date", "store_nbr"], how="left")
    return out.select("id", "date", "store_nbr", "item_nbr", "unit_sales", "transactions")


def forward_fill_oil_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales date with the latest oil price known on a sales date."""
    oil = read_table(spark, tables_dir, "oil_prices")
    return forward_fill_prices(_sales_dates(spark, tables_dir), oil).orderBy("date")


def collapse_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per date of holidays that were not transferred away."""
    return collapse_holidays_op(read_table(spark, tables_dir, "holiday_events"))


def flag_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales date with ``is_holiday`` 1 or 0."""
    holidays = read_table(spark, tables_dir, "holiday_events")
    return flag_holidays_op(_sales_dates(spark, tables_dir), holidays)


def assemble_sample(spark: SparkSession, tables_dir: str, start: dt.date = SAMPLE_START,
                    end: dt.date = SAMPLE_END,
                    stores: Sequence[int] = SAMPLE_STORES) -> DataFrame:
    """The enriched working sample, before projection to its published columns.

    Keeps records of ``stores`` dated ``start`` .. ``end`` (inclusive), joined
    to items (a listed-k-times item gives k rows), stores, the forward-filled
    oil price, store traffic and the holiday flag.
    """
    feed = read_table(spark, tables_dir, "store_sales")
    sliced = filter_members(filter_date_range(feed, "date", start, end), "store_nbr", stores)
    records = sales_records(sliced, SALES_COLUMNS)
    oil = forward_fill_prices(feed.select("date").distinct(),
                              read_table(spark, tables_dir, "oil_prices"))
    oil = filter_date_range(oil, "date", start, end)
    products = read_table(spark, tables_dir, "products").select("item_nbr")
    store_dim = read_table(spark, tables_dir, "stores").select("store_nbr", "cluster", "state")
    traffic = store_traffic_per_day(read_table(spark, tables_dir, "store_traffic"))
    holidays = read_table(spark, tables_dir, "holiday_events")
    out = join_dimensions(records, [(products, ["item_nbr"]), (store_dim, ["store_nbr"]),
                                    (oil, ["date"]), (traffic, ["date", "store_nbr"])])
    return flag_holidays_op(out, holidays)


def assemble_sales_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the working sample (stores 1-3, first half of 2017)."""
    sample = select_columns(assemble_sample(spark, tables_dir), SAMPLE_COLUMNS)
    return publish(spark, sample, table_path(spark, "assembled_sample"))


def assembled_sample_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the working sample as headed CSV and return what reads back."""
    sample = assemble_sample(spark, tables_dir).select(*SAMPLE_COLUMNS)
    path = table_path(spark, "assembled_sample_csv")
    write_csv(sample, path)
    return read_csv(spark, path, schema=sample.schema)


# --- the same results in DuckDB SQL ------------------------------------------

JOIN_ITEM_STORE_DIMENSIONS_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT r.id, r.date, r.store_nbr, r.item_nbr, r.unit_sales, r.onpromotion, r.loaded_at,
       p.family, p.class, p.perishable, s.city, s.state, s.type, s.cluster
FROM records r LEFT JOIN products p ON r.item_nbr = p.item_nbr
LEFT JOIN stores s ON r.store_nbr = s.store_nbr"""

JOIN_STORE_TRAFFIC_SQL = "WITH " + SALES_RECORDS_SQL + """,
traffic AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic)
SELECT r.id, r.date, r.store_nbr, r.item_nbr, r.unit_sales, t.transactions
FROM records r LEFT JOIN traffic t ON r.date = t.date AND r.store_nbr = t.store_nbr"""

FORWARD_FILL_OIL_PRICE_SQL = """
WITH dates AS (SELECT DISTINCT date FROM store_sales),
joined AS (
  SELECT d.date, o.dcoilwtico FROM dates d
  LEFT JOIN (SELECT date, dcoilwtico FROM oil_prices
             WHERE dcoilwtico IS NOT NULL AND NOT isnan(dcoilwtico)) o USING (date)
)
SELECT date, last_value(dcoilwtico IGNORE NULLS) OVER (
         ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dcoilwtico
FROM joined ORDER BY date"""

COLLAPSE_HOLIDAYS_SQL = """
SELECT date, min(type) AS type, min(locale) AS locale
FROM holiday_events WHERE transferred = false GROUP BY date"""

FLAG_HOLIDAYS_SQL = """
WITH dates AS (SELECT DISTINCT date FROM store_sales)
SELECT date, CAST(CASE WHEN date IN (SELECT date FROM holiday_events WHERE transferred = false)
                      THEN 1 ELSE 0 END AS BIGINT) AS is_holiday
FROM dates"""

ASSEMBLE_SALES_DATASET_SQL = "WITH " + SALES_RECORDS_SQL + """
SELECT r.id, r.date, r.store_nbr, r.item_nbr, r.unit_sales, s.cluster, s.state,
       CAST(CASE WHEN r.date IN (SELECT date FROM holiday_events WHERE transferred = false)
                 THEN 1 ELSE 0 END AS BIGINT) AS is_holiday
FROM records r LEFT JOIN products p ON r.item_nbr = p.item_nbr
LEFT JOIN stores s ON r.store_nbr = s.store_nbr
WHERE r.date BETWEEN DATE '2017-01-01' AND DATE '2017-06-30' AND r.store_nbr IN (1, 2, 3)"""
