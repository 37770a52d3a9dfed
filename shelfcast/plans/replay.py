"""Replay past nightly forecasts with standing models and set them beside actual sales."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import forecast as fc
from shelfcast.operators.ledger import LEDGER_COLUMNS, append_forecasts
from shelfcast.operators.records import store_days
from shelfcast.operators.registry import store_model_name
from shelfcast.operators.tree_scoring import score_with_trees
from shelfcast.plans.features import load_records, store_forecast_features_from
from shelfcast.plans.forecasting import KEY, materialize, train_models
from shelfcast.session import table_path
from shelfcast.sources.snapshots import read_latest, write_next

REPLAYED_DAYS = 90


def standing_models(spark: SparkSession, tables_dir: str, records: DataFrame, until: dt.date) -> DataFrame:
    """Every store's model trained on the records up to a day; trained and stored by the first call, read by later ones."""
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    root = table_path(spark, f"standing_store_models/{source}-{until:%Y%m%d}")
    stored = read_latest(spark, root)
    if stored is None:
        features = store_forecast_features_from(records.filter(F.to_date("date") <= F.lit(until)))
        models, _, _ = train_models(spark, materialize(fc.label_and_split(features, [KEY], "quantity")))
        version = F.substring(F.sha2(F.to_json(F.struct("feature", "threshold", "value")), 256), 1, 8)
        stored = write_next(spark, models.withColumns({
            "model_name": store_model_name(F.col(KEY)), "model_version": version}), root)
    return stored


def forecast_days(spark: SparkSession, rows: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast the day after every feature row with the stored models and append the forecasts to the ledger.

    Nothing is fitted.  Forecasts already in the ledger are not added again.
    """
    scored = score_with_trees(rows.withColumnRenamed("quantity", "total_sales"), models, KEY, fc.PREDICTORS, ["datetime", "total_sales"])
    day = F.to_date("datetime")
    forecasts = materialize(scored.join(models.select(KEY, "model_name", "model_version"), KEY).select(
        KEY, day.alias("feature_date"), F.date_add(day, 1).alias("prediction_date"), F.col("prediction").alias("predicted_sales"),
        F.col("total_sales").alias("naive_sales"), "model_name", "model_version"))
    append_forecasts(spark, forecasts.select(*LEDGER_COLUMNS), table_path(spark, "forecast_ledger"))
    return forecasts


def replay_nightly_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store's standing model would have forecast on each of the last 90 days, beside what was sold."""
    records = load_records(spark, tables_dir)
    latest = records.agg(F.to_date(F.max("date"))).first()[0]
    if latest is None:
        latest = dt.date(1970, 4, 1)
    until = latest - dt.timedelta(days=REPLAYED_DAYS)
    models = standing_models(spark, tables_dir, records, until)
    rows = store_forecast_features_from(records).filter(F.to_date("datetime") > F.lit(until))
    forecasts = forecast_days(spark, rows, models)
    actual = store_days(records).select(KEY, F.to_date("datetime").alias("prediction_date"), F.col("quantity").alias("actual_sales"))
    return forecasts.join(actual, [KEY, "prediction_date"], "left").select(
        KEY, "feature_date", "prediction_date", "predicted_sales", "naive_sales", "actual_sales")
