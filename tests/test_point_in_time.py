"""Store features as known when forecasts were due, against a full recomputation per due moment."""

import datetime as dt

from shelfcast.operators.point_in_time import day_versions
from shelfcast.plans.point_in_time import POINT_IN_TIME_STORE_FEATURES_SQL, point_in_time_store_features
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


def test_equals_recomputing_every_due_moment(spark, sf_small, odd_dir):
    for tables_dir in (sf_small, odd_dir):
        assert_same_rows(spark_rows(point_in_time_store_features(spark, tables_dir)),
                         duckdb_rows(tables_dir, POINT_IN_TIME_STORE_FEATURES_SQL))


def write_sales(spark, path, rows):
    spark.createDataFrame(rows, "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean, "
                                "loaded_at timestamp_ntz").write.parquet(f"{path}/store_sales.parquet")


def test_a_late_record_changes_only_later_rows(spark, tmp_path):
    start = dt.date(2016, 3, 1)
    rows = [(k, start + dt.timedelta(k), 4, 1, float(k), False, dt.datetime(2016, 3, 2, 6) + dt.timedelta(k))
            for k in range(20) if k != 9]
    # Made up for the test: one day arrives late as a whole, another gets one more record at midnight.
    rows.append((50, start + dt.timedelta(9), 4, 1, 100.0, False, dt.datetime(2016, 3, 15)))
    late = (51, start + dt.timedelta(10), 4, 1, 1000.0, False, dt.datetime(2016, 3, 16))
    write_sales(spark, tmp_path / "before", rows)
    write_sales(spark, tmp_path / "after", [*rows, late])
    before, after = ({row.datetime.date(): row for row in point_in_time_store_features(spark, str(tmp_path / name)).collect()}
                     for name in ("before", "after"))
    assert start + dt.timedelta(9) not in before  # not one of its records was known when due
    for day, row in after.items():
        if day == start + dt.timedelta(10):
            assert row.final_quantity == 1010 and row.quantity == before[day].quantity == 10
        elif day < start + dt.timedelta(14):
            assert row == before[day]
    assert after[start + dt.timedelta(14)].rolling_mean_7 > before[start + dt.timedelta(14)].rolling_mean_7 + 100


def test_versions_hold_from_one_arrival_to_the_next(spark):
    day = dt.date(2016, 5, 1)
    rows = [(day, 1, 2.0, dt.datetime(2016, 5, 2, 3)), (day, 1, 3.0, dt.datetime(2016, 5, 9, 0)), (day, 1, 4.0, None),
            (day, None, 9.0, dt.datetime(2016, 5, 2))]
    found = day_versions(spark.createDataFrame(rows, "date date, store_nbr long, unit_sales double, loaded_at timestamp_ntz"))
    assert [(row.valid_from, row.valid_to, row.quantity, row.final_quantity) for row in found.orderBy(
        "quantity").collect()] == [(day, dt.date(2016, 5, 8), 2.0, 9.0), (dt.date(2016, 5, 8), None, 5.0, 9.0), (None, None, 9.0, 9.0)]
