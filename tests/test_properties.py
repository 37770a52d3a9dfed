"""Properties that must hold whatever the data: totals, order, partitioning."""

import datetime as dt

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from shelfcast.operators import registry as reg
from shelfcast.operators.records import exact_sum
from shelfcast.operators.timeseries import chronological_split, fill_calendar, walk_forward_folds
from shelfcast.plans import features
from tests.helpers import assert_same_rows, spark_rows

DAYS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                          st.floats(-5, 50, allow_nan=False)), min_size=1, max_size=60)


def _days(spark, rows):
    data = {}
    for store, day, qty in rows:
        data[(store, day)] = data.get((store, day), 0.0) + qty
    return spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), q) for (s, d), q in data.items()],
        "location_id string, datetime timestamp_ntz, quantity double")


@settings(max_examples=8, deadline=None)
@given(rows=DAYS)
def test_gap_filling_keeps_totals_and_makes_series_dense(spark, rows):
    days = _days(spark, rows)
    dense = fill_calendar(days, ["location_id"], "quantity")
    before = {r.location_id: r.t for r in days.groupBy("location_id").agg(
        F.sum("quantity").alias("t")).collect()}
    after = dense.groupBy("location_id").agg(
        F.sum("quantity").alias("t"), F.count(F.lit(1)).alias("n"),
        F.min("datetime").alias("lo"), F.max("datetime").alias("hi")).collect()
    for r in after:
        assert abs(r.t - before[r.location_id]) < 1e-6
        assert r.n == (r.hi - r.lo).days + 1


@settings(max_examples=8, deadline=None)
@given(rows=DAYS)
def test_training_rows_precede_test_and_validation_rows(spark, rows):
    split = chronological_split(_days(spark, rows), ["location_id"])
    for r in split.groupBy("location_id").agg(
            F.max(F.when(F.col("split") == "train", F.col("datetime"))).alias("last_train"),
            F.min(F.when(F.col("split") == "test", F.col("datetime"))).alias("first_test")
    ).collect():
        if r.last_train and r.first_test:
            assert r.last_train < r.first_test
    folds, _ = walk_forward_folds(split.where(F.col("split") == "train"), ["location_id"])
    for r in folds.groupBy("location_id", "fold").agg(
            F.max(F.when(F.col("role") == "train", F.col("datetime"))).alias("a"),
            F.min(F.when(F.col("role") == "validate", F.col("datetime"))).alias("b")).collect():
        assert r.a < r.b


def test_features_ignore_input_partitioning(spark, sf_small):
    records = features.load_records(spark, sf_small)
    a = features.store_forecast_features_from(records)
    b = features.store_forecast_features_from(records.repartition(13).orderBy(F.rand(3)))
    # Sums may differ in the last bit with the order of addition.
    assert_same_rows(spark_rows(b), spark_rows(a))


def test_one_production_model_per_name_after_promotion(spark, sf_small):
    registry = spark.read.parquet(f"{sf_small}/model_versions.parquet")
    challengers, _ = reg.latest_challengers(registry)
    decisions = challengers.select("name", F.col("version").alias("challenger_version"),
                                   F.lit(True).alias("promote"))
    after = reg.apply_promotions(registry, decisions)
    promoted = {r.name for r in challengers.collect()}
    counts = {r.name: r["count"] for r in after.where(F.col("current_stage") == "Production")
              .groupBy("name").count().collect()}
    assert all(counts[name] == 1 for name in promoted)


def test_very_large_quantities_are_summed_too(spark):
    records = spark.createDataFrame([(1, 2e18), (1, 5.5), (2, None), (3, -3e20), (3, 0.5)], "k long, units double")
    assert dict(records.groupBy("k").agg(exact_sum("units")).collect()) == {1: 2e18 + 5.5, 2: 0.0, 3: -3e20}
