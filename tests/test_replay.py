"""Replayed forecasts against the models' own predictions."""

import numpy as np
from pyspark.sql import functions as F
from shelfcast.plans.features import store_features
from shelfcast.plans.forecasting import KEY
from shelfcast.plans.replay import replay_nightly_forecasts
from shelfcast.session import table_path


def test_a_replay_reuses_the_models_and_adds_nothing(spark, sf_small):
    first = replay_nightly_forecasts(spark, sf_small).collect()
    ledger = spark.read.parquet(table_path(spark, "forecast_ledger"))
    rows = ledger.count()
    again = replay_nightly_forecasts(spark, sf_small).collect()
    assert sorted(first) == sorted(again) and len(first) > 50
    assert spark.read.parquet(table_path(spark, "forecast_ledger")).count() == rows
    quantities = {(row[KEY], row.day): row.quantity for row in store_features(spark, sf_small).withColumn("day", F.to_date("datetime")).collect()}
    assert all(np.isfinite(row.predicted_sales) and row.naive_sales == quantities[row[KEY], row.feature_date] for row in first)
    assert all(row.actual_sales == quantities.get((row[KEY], row.prediction_date), row.actual_sales) for row in first)
