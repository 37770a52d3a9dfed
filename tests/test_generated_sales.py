"""Feature and report jobs against DuckDB on generated feeds with odd rows:
NaN and null quantities, null stores, negative sales and re-delivered copies."""

import datetime as dt
import tempfile

import hypothesis.strategies as st
import pandas as pd
from hypothesis import given, settings

from shelfcast.plans import features, reports
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

QTY = st.one_of(st.floats(-3, 40, allow_nan=False), st.just(float("nan")), st.none())
ROW = st.tuples(st.integers(0, 25), st.sampled_from([1, 2, 3, None]), st.integers(1, 4), QTY,
                st.booleans())

CHECKS = [
    (features.store_forecast_features, features.STORE_FORECAST_FEATURES_SQL),
    (features.daily_sales_features, features.DAILY_SALES_FEATURES_SQL),
    (features.store_features_gap_filled, features.STORE_FEATURES_GAP_FILLED_SQL),
    (reports.total_store_sales, reports.TOTAL_STORE_SALES_SQL),
    (reports.missing_days_per_store, reports.MISSING_DAYS_PER_STORE_SQL),
    (reports.describe_sales_columns, reports.DESCRIBE_SALES_COLUMNS_SQL),
]


def _write_feed(rows) -> str:
    records = []
    for i, (day, store, item, qty, copy) in enumerate(rows):
        rec = {"id": i, "date": dt.date(2024, 1, 1) + dt.timedelta(days=day), "store_nbr": store,
               "item_nbr": item, "unit_sales": qty, "onpromotion": None,
               "loaded_at": dt.datetime(2024, 3, 1)}
        records.append(rec)
        if copy:
            records.append(dict(rec))
    folder = tempfile.mkdtemp(prefix="feed-")
    pd.DataFrame(records).astype({"store_nbr": "Int64", "unit_sales": "float64"}).to_parquet(
        f"{folder}/store_sales.parquet", index=False, coerce_timestamps="us")
    return folder


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(ROW, min_size=5, max_size=80))
def test_jobs_match_sql_on_generated_feeds(spark, rows):
    folder = _write_feed(rows)
    for job, sql in CHECKS:
        assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, sql))
