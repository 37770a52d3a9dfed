"""Feature and report jobs agree with their DuckDB statements on real tables."""

import datetime as dt
import re

import pytest

from shelfcast.operators import aggregates
from shelfcast.operators.records import sales_records
from shelfcast.plans import features, reports
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (features.store_forecast_features, features.STORE_FORECAST_FEATURES_SQL, False),
    (features.daily_sales_features, features.DAILY_SALES_FEATURES_SQL, False),
    (features.store_features_gap_filled, features.STORE_FEATURES_GAP_FILLED_SQL, False),
    (features.store_analytics_table, features.STORE_ANALYTICS_TABLE_SQL, False),
    (features.daily_totals, features.DAILY_TOTALS_SQL, False),
    (features.store_daily_totals, features.STORE_DAILY_TOTALS_SQL, False),
    (reports.total_store_sales, reports.TOTAL_STORE_SALES_SQL, False),
    (reports.monthly_store_sales, reports.MONTHLY_STORE_SALES_SQL, False),
    (reports.weekday_store_sales, reports.WEEKDAY_STORE_SALES_SQL, True),
    (reports.missing_days_per_store, reports.MISSING_DAYS_PER_STORE_SQL, False),
    (reports.daily_sales_and_items, reports.DAILY_SALES_AND_ITEMS_SQL, False),
    (reports.store_item_counts, reports.STORE_ITEM_COUNTS_SQL, True),
    (reports.dataset_extent, reports.DATASET_EXTENT_SQL, False),
    (reports.describe_sales_columns, reports.DESCRIBE_SALES_COLUMNS_SQL, False),
    (reports.top_items, reports.TOP_ITEMS_SQL, False),
    (reports.keep_top_items, reports.KEEP_TOP_ITEMS_SQL, False),
    (reports.late_delivery_report, reports.LATE_DELIVERY_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql), ordered)


def test_store_report_json_parses_back_to_the_reports(spark, sf_small):
    import json

    rows = reports.store_report_json(spark, sf_small).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(json.loads(r.record))
    expected = {"total": reports.total_store_sales, "monthly": reports.monthly_store_sales,
                "weekday": reports.weekday_store_sales}
    for name, job in expected.items():
        df = job(spark, sf_small)
        want = sorted(tuple(x.asDict().items()) for x in df.collect())
        got = sorted(tuple((k, rec[k]) for k in df.columns) for rec in by_report[name])
        assert all(set(rec) == set(df.columns) for rec in by_report[name])
        assert len(got) == len(want)
        for g, w in zip(got, want):
            for (gk, gv), (wk, wv) in zip(g, w):
                assert gk == wk
                assert gv == wv or abs(gv - wv) < 1e-6


def test_dataset_extent_counts_present_values_and_sorts_no_records(spark):
    columns = "id bigint, date date, store_nbr bigint, item_nbr bigint"
    day = [dt.date(2017, 1, d) for d in range(1, 4)]
    sales = spark.createDataFrame(
        [(1, day[1], 7, 40), (1, day[1], 7, 40), (2, day[0], 7, 41), (3, day[2], None, 42),
         (4, day[2], 2, None), (5, day[2], None, None), (6, day[1], 2, 40)], columns)
    found = aggregates.dataset_extent(sales_records(sales))
    assert found.collect() == [(day[0], day[2], 3, 2, 3, 3, [2, 7])]
    empty = aggregates.dataset_extent(sales_records(sales.limit(0)))
    assert empty.collect() == [(None, None, 0, 0, 0, 0, [])]
    # Grouped object aggregation holds few groups before it sorts all rows that follow.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert set(re.findall(r"ObjectHashAggregate\(keys=\[(.*?)\]", plan)) == {""}
