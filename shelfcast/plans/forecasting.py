"""Forecasting jobs: labelled splits, folds, baselines, model selection,
tuning, training and next-day forecasts, for every store at once and for
the all-store daily series.

The labelled split is checkpointed once per job (to the cluster's checkpoint
folder), because the folds, the fits and the baselines all read it and
recomputing it would re-read the whole sales feed each time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import forecast as fc
from shelfcast.operators.ledger import LEDGER_COLUMNS, append_forecasts
from shelfcast.operators.registry import store_model_name
from shelfcast.operators.timeseries import first_rows, latest_rows, walk_forward_folds
from shelfcast.plans.features import daily_features, store_features
from shelfcast.session import checkpoint, table_path
from shelfcast.sources.tables import publish, read_splits, write_parquet, write_splits

KEY = "location_id"
SPLIT_COLUMNS = ["datetime", "location_id", "total_sales", "day_of_week", "month",
                 "is_weekend", "lag_1", "lag_7", "rolling_mean_7", "target", "split"]
TRIAL_SEED = 42
N_TRIALS = 50


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder, cutting its lineage."""
    return checkpoint(df)


def store_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-store feature rows with next-row target and train/test split."""
    return fc.label_and_split(store_features(spark, tables_dir), [KEY], "quantity")


def store_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each store's feature rows with next-row sales and split them 80/20."""
    return store_split_rows(spark, tables_dir).select(*SPLIT_COLUMNS)


def daily_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.label_and_split(daily_features(spark, tables_dir), [], "total_sales")


def daily_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the daily feature rows with next-day sales and split them 80/20."""
    return daily_split_rows(spark, tables_dir)


def write_store_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each store's train and test rows as separately readable datasets."""
    path = table_path(spark, "store_splits")
    write_splits(store_train_test_split(spark, tables_dir), path, [KEY])
    return read_splits(spark, path, [KEY]).select(*SPLIT_COLUMNS)


def walk_forward_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding-window folds over each store's training rows.

    Stores too short for five folds are written to a report table.
    """
    train = store_split_rows(spark, tables_dir).where(F.col("split") == "train")
    folds, short = walk_forward_folds(train, [KEY], 5)
    write_parquet(short, table_path(spark, "stores_too_short_for_folds"))
    return folds.select(KEY, "fold", "datetime", "role")


def latest_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feature row of every store series."""
    return latest_rows(store_features(spark, tables_dir), [KEY])


def model_input_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five training predictor rows of each store: a model's input example."""
    train = store_split_rows(spark, tables_dir).where(F.col("split") == "train")
    return first_rows(train, [KEY], 5).select(KEY, "datetime", *fc.PREDICTORS)


def naive_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of 'tomorrow equals today' on each store's test rows."""
    test = store_split_rows(spark, tables_dir).where(F.col("split") == "test")
    return fc.naive_errors(test, [KEY]).select(KEY, "test_rows", "rmse", "mae")


def sample_tuning_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty seeded random parameter sets per store and model family."""
    train = store_split_rows(spark, tables_dir).where(F.col("split") == "train")
    return fc.sample_trials(train, KEY, n_trials=N_TRIALS, seed=TRIAL_SEED)


# --- model selection and training ----------------------------------------------------

def screen_families(spark: SparkSession, split: DataFrame, key: str = KEY
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cross-validate both default families per series.

    Returns ``(scores, short, candidates)``; series without five folds are in
    ``short`` and absent from ``scores``.
    """
    train = split.where(F.col("split") == "train")
    folds, short = walk_forward_folds(train, [key], 5)
    candidates = fc.default_candidates(spark)
    scores = fc.cross_validate(fc.fold_rows(split, folds, key), candidates, key, fc.PREDICTORS)
    return scores, short, candidates


def tune(spark: SparkSession, split: DataFrame, winners: DataFrame, key: str = KEY,
         n_trials: int = N_TRIALS) -> DataFrame:
    """Run ``n_trials`` random trials of each series' winning family.

    Returns per series the best trial (lowest mean fold RMSE, ties to the
    lower trial number) with its parameters and scores.
    """
    train = split.where(F.col("split") == "train")
    folds, _ = walk_forward_folds(train, [key], 5)
    trials = fc.sample_trials(winners.select(key), key, n_trials=n_trials, seed=TRIAL_SEED)
    trials = trials.join(winners.select(key, "family"), [key, "family"])
    candidates = trials.select(
        key, F.concat(F.lit("trial_"), F.col("trial").cast("string")).alias("candidate"),
        "trial", "family", F.to_json("params").alias("params"))
    scores = fc.score_trials(fc.fold_rows(split, folds, key), candidates, key, fc.PREDICTORS)
    return fc.select_best(scores, candidates, key, order_col="trial", places=None)


def train_models(spark: SparkSession, split: DataFrame, key: str = KEY, tuned: bool = False
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Select (and optionally tune) a family per series, refit it and test it.

    Returns ``(models, chosen, short)``: one model row per series with test
    metrics, the chosen candidate with its CV scores, and the series too
    short for five folds (reported, skipped).
    """
    scores, short, candidates = screen_families(spark, split, key)
    chosen = materialize(fc.select_best(scores, candidates, key))
    if tuned:
        chosen = materialize(tune(spark, split, chosen, key))
    models = fc.refit_and_test(split, chosen, key, fc.PREDICTORS)
    return models, chosen, short


def train_store_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose forest or boosted trees per store, refit on train rows, score test rows."""
    split = materialize(store_split_rows(spark, tables_dir))
    models, chosen, short = train_models(spark, split)
    write_parquet(short, table_path(spark, "stores_too_short_for_folds"))
    models = publish(spark, models.withColumn("model_name", store_model_name(F.col(KEY))),
                     table_path(spark, "store_models"))
    naive = fc.naive_errors(split.where(F.col("split") == "test"), [KEY])
    return (models.join(chosen.select(KEY, "cv_rmse"), KEY)
            .join(naive.select(KEY, F.col("rmse").alias("naive_rmse")), KEY)
            .select(KEY, "train_rows", "test_rows", "naive_rmse",
                    F.col("family").alias("model_family"), "cv_rmse", "test_rmse", "test_mae"))


def train_store_forecasters_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune each store's chosen family, refit it and set it beside the untuned choice and the naive forecast.

    The tuned model is saved for every store, also where the untuned one does
    better; stores too short for five folds are written to a report table.
    """
    split = materialize(store_split_rows(spark, tables_dir))
    scores, short, candidates = screen_families(spark, split)
    write_parquet(short, table_path(spark, "stores_too_short_for_folds"))
    chosen = materialize(fc.select_best(scores, candidates, KEY))
    untuned = fc.refit_and_test(split, chosen, KEY, fc.PREDICTORS).select(KEY, F.col("test_rmse").alias("untuned_test_rmse"))
    best = materialize(tune(spark, split, chosen))
    models = publish(spark, fc.refit_and_test(split, best, KEY, fc.PREDICTORS).withColumn(
        "model_name", store_model_name(F.col(KEY))), table_path(spark, "tuned_store_models"))
    naive = fc.naive_errors(split.where(F.col("split") == "test"), [KEY]).select(KEY, F.col("rmse").alias("naive_rmse"))
    errors = (models.join(best.select(KEY, F.col("cv_rmse").alias("best_cv_rmse")), KEY).join(untuned, KEY).join(naive, KEY))
    gain = (lambda other: F.try_divide(F.col(other) - F.col("test_rmse"), F.col(other)) * 100)
    return errors.select(
        KEY, F.col("family").alias("model_family"), F.from_json("params", "map<string,double>").alias("best_params"), "best_cv_rmse",
        "test_rows", F.col("test_rmse").alias("tuned_test_rmse"), "untuned_test_rmse", "naive_rmse",
        gain("untuned_test_rmse").alias("gain_over_untuned"), gain("naive_rmse").alias("gain_over_naive"))


def forecast_gain_over_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each store's chosen model improves on 'tomorrow equals today'.

    Both forecasts are scored on the store's test rows; the gain is
    ``(naive - model) / naive * 100`` for RMSE and for MAE.
    """
    split = materialize(store_split_rows(spark, tables_dir))
    models, _, _ = train_models(spark, split)
    errors = materialize(models).select(KEY, "family", F.col("test_rmse").alias("rmse"),
                                        F.col("test_mae").alias("mae"))
    naive = fc.naive_errors(split.where(F.col("split") == "test"), [KEY])
    return fc.naive_gain(errors, naive, [KEY]).select(
        KEY, F.col("family").alias("model_family"), "rmse", "mae", "naive_rmse", "naive_mae",
        "rmse_gain_pct", "mae_gain_pct")


POOLED_PARAMS = {"n_estimators": 100, "max_depth": 12, "min_samples_split": 2}


def pooled_store_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest for all stores, fitted with MLlib on every store's train rows.

    The store number is a predictor, so the pooled model shares what stores
    have in common while still telling them apart.  Test errors per store
    are reported next to the naive forecast's.
    """
    from shelfcast.operators.mllib_models import fit_pipeline

    split = materialize(store_split_rows(spark, tables_dir).withColumn(
        "store", F.col(KEY).cast("double")))
    predictors = [*fc.PREDICTORS, "store"]
    model = fit_pipeline(split.where(F.col("split") == "train"), predictors, "target",
                         "random_forest", POOLED_PARAMS, seed=17)
    scored = model.transform(split.where(F.col("split") == "test"))
    errors = fc.forecast_errors(scored, [KEY]).withColumnRenamed("rows", "test_rows")
    naive = fc.naive_errors(split.where(F.col("split") == "test"), [KEY])
    return errors.join(naive.select(KEY, F.col("rmse").alias("naive_rmse"),
                                    F.col("mae").alias("naive_mae")), KEY)


def cross_validate_store_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward scores of both candidate families for every store."""
    split = materialize(store_split_rows(spark, tables_dir))
    scores, _, _ = screen_families(spark, split)
    return scores.select(KEY, F.col("candidate").alias("model_family"), "folds", "cv_rmse",
                         "cv_rmse_std", "cv_mae", "cv_mae_std")


def select_model_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The family per store with the lowest CV RMSE (four places), ties to the forest."""
    split = materialize(store_split_rows(spark, tables_dir))
    scores, _, candidates = screen_families(spark, split)
    best = fc.select_best(scores, candidates, KEY)
    return best.select(KEY, F.col("family").alias("model_family"), "cv_rmse", "cv_rmse_std")


def tune_store_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty trials of each store's winning family; the best parameters per store."""
    split = materialize(store_split_rows(spark, tables_dir))
    scores, _, candidates = screen_families(spark, split)
    winners = materialize(fc.select_best(scores, candidates, KEY))
    best = tune(spark, split, winners)
    return (best.join(winners.select(KEY, F.col("cv_rmse").alias("default_cv_rmse")), KEY)
            .select(KEY, F.col("family").alias("model_family"),
                    F.col("candidate").alias("best_trial"),
                    F.from_json("params", "map<string,double>").alias("params"),
                    "cv_rmse", "cv_rmse_std", "default_cv_rmse"))


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each predictor in each store's model, largest first."""
    split = materialize(store_split_rows(spark, tables_dir))
    models, _, _ = train_models(spark, split)
    models = materialize(models)
    return fc.feature_importances(models, KEY).select(
        KEY, F.col("family").alias("model_family"), "predictor", "importance", "rank")


# --- forecasts -------------------------------------------------------------------------

def forecast_rows(scored: DataFrame, model_name, model_version) -> DataFrame:
    """Scored latest rows as forecasts dated one day after their feature date."""
    feature_date = F.to_date("datetime")
    return scored.select(
        KEY, feature_date.alias("feature_date"),
        F.date_add(feature_date, 1).alias("prediction_date"),
        model_name.alias("model_name"), model_version.alias("model_version"),
        "status", F.col("prediction").alias("predicted_sales"))


def forecast_stores_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's forecast for every store with a model, from its newest feature row.

    The forecasts are appended to the forecast ledger; a replayed batch adds
    nothing.
    """
    split = materialize(store_split_rows(spark, tables_dir))
    models, _, _ = train_models(spark, split)
    models = materialize(models.withColumn(
        "model_version", F.substring(F.md5(F.to_json(F.struct("feature", "threshold", "value"))),
                                     1, 8)))
    latest = latest_rows(store_features(spark, tables_dir), [KEY]).withColumnRenamed(
        "quantity", "total_sales")
    scored = fc.score_rows(latest, models, KEY, ["datetime"], "datetime timestamp_ntz")
    versions = models.select(KEY, "model_version")
    out = materialize(forecast_rows(scored.join(versions, KEY), store_model_name(F.col(KEY)),
                                    F.col("model_version")))
    append_forecasts(spark, out.where(F.col("status") == "ok").select(*LEDGER_COLUMNS),
                     table_path(spark, "forecast_ledger"))
    return out.select(KEY, "feature_date", "prediction_date", "model_name", "status",
                      "predicted_sales")


def naive_forecast_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'tomorrow equals today' forecast per store from its newest feature row."""
    latest = latest_rows(store_features(spark, tables_dir), [KEY])
    feature_date = F.to_date("datetime")
    return latest.select(
        KEY, feature_date.alias("feature_date"),
        F.date_add(feature_date, 1).alias("prediction_date"),
        F.col("quantity").alias("predicted_sales"),
        F.lit("naive").alias("model_name"), F.lit("0").alias("model_version"))


def append_forecast_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a naive forecast batch twice to a new ledger; the replay adds nothing."""
    batch = materialize(naive_forecast_batch(spark, tables_dir))
    path = table_path(spark, f"ledger_runs/{dt.date.today():%Y%m%d}-{uuid.uuid4().hex[:12]}")
    append_forecasts(spark, batch, path)
    append_forecasts(spark, batch, path)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)
