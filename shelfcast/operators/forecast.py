"""Per-series forecasting as grouped Spark jobs.

Every series (a store, or the single all-store series) gets its own models.
The work is laid out as tables and shuffled by Spark:

* fold rows: a series' training rows exploded over walk-forward folds;
* candidates: model family and parameters to try (the two defaults, or
  seeded random trials drawn from a hash, so draws never depend on
  partitioning);
* one ``applyInPandas`` group fits a candidate on all folds of one series, or
  of a few if there are many series, and scores the validation rows: boosted
  trees that grow in lock step share the cost of every step;
  the trials of a tuning run are fitted together, one group per (series, fold);
* the refit of the chosen candidate and its test scoring run on a few series at once;
* scoring pairs each series' rows with its model through ``cogroup``.

A group holds the daily rows of a few series, a size bounded by the calendar.
Models travel as arrays (see :mod:`shelfcast.functions.trees`).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions import trees
from shelfcast.operators.timeseries import chronological_split, next_step_target
from shelfcast.session import ship_package

PREDICTORS = ["total_sales", "day_of_week", "month", "is_weekend", "lag_1", "lag_7",
              "rolling_mean_7"]
FAMILIES = [trees.RANDOM_FOREST, trees.BOOSTED_TREES]

MODEL_FIELDS = ("family string, params string, base_score double, rate double, depth int, "
                "part_offsets array<int>, part_trees array<int>, feature array<int>, "
                "threshold array<double>, left array<int>, right array<int>, "
                "value array<double>, importance array<double>, predictors array<string>, "
                "train_rows bigint, target_min double, target_max double")


def label_and_split(features: DataFrame, keys: Sequence[str], value_col: str = "total_sales",
                    fraction: float = 0.8) -> DataFrame:
    """Next-row target and an 80/20 chronological split per series.

    ``value_col`` is renamed ``total_sales``; each series' last row (no next
    value) is dropped.
    """
    df = features if value_col == "total_sales" else features.withColumnRenamed(
        value_col, "total_sales")
    return chronological_split(next_step_target(df, keys, "total_sales"), keys, fraction)


# --- errors ---------------------------------------------------------------------

def forecast_errors(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction",
                    target: str = "target") -> DataFrame:
    """Per series: rows, RMSE and MAE of ``target - prediction``."""
    e = F.col(target) - F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))


def naive_errors(test: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Errors of 'tomorrow equals today' (prediction = the row's total_sales)."""
    out = forecast_errors(test.withColumn("prediction", F.col("total_sales")), keys)
    return out.withColumnRenamed("rows", "test_rows")


def naive_gain(model_errors: DataFrame, naive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Model against the naive forecast: ``(naive - model) / naive * 100`` for RMSE and MAE."""
    j = model_errors.join(naive.select(*keys, F.col("rmse").alias("naive_rmse"),
                                       F.col("mae").alias("naive_mae")), list(keys))
    pct = (lambda m, n: F.try_divide(F.col(n) - F.col(m), F.col(n)) * 100)
    return j.withColumn("rmse_gain_pct", pct("rmse", "naive_rmse")).withColumn(
        "mae_gain_pct", pct("mae", "naive_mae"))


# --- candidates -------------------------------------------------------------------

def default_candidates(spark: SparkSession) -> DataFrame:
    """The two screening candidates: forest first (it wins ties), then boosting."""
    rows = [(f, i, f, json.dumps(trees.DEFAULTS[f])) for i, f in enumerate(FAMILIES)]
    return spark.createDataFrame(rows, "candidate string, position int, family string, "
                                       "params string")


def uniform(*parts: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of ``parts``."""
    mask = (1 << 53) - 1
    return (F.xxhash64(*parts).bitwiseAND(F.lit(mask)).cast("double")
            / F.lit(float(1 << 53)))


def _space_map(family: str, seed: int, key: str) -> Column:
    names, values = [], []
    for name, (kind, lo, hi) in trees.SPACES[family].items():
        u = uniform(F.lit(seed), F.col(key), F.col("family"), F.col("trial"), F.lit(name))
        if kind == "int":
            v = F.lit(float(lo)) + F.floor(u * F.lit(float(hi - lo + 1)))
        elif kind == "float":
            v = F.lit(float(lo)) + u * F.lit(float(hi - lo))
        else:
            raise ValueError(f"unknown parameter kind {kind!r} for {name}")
        names.append(F.lit(name))
        values.append(v.cast("double"))
    return F.map_from_arrays(F.array(*names), F.array(*values))


def sample_trials(series: DataFrame, key: str, families: Sequence[str] = tuple(FAMILIES),
                  n_trials: int = 50, seed: int = 42) -> DataFrame:
    """``n_trials`` seeded random parameter sets per series and family.

    Values are inclusive-bounded draws on a linear scale from each family's
    search space; a draw depends only on (seed, series, family, trial,
    parameter), never on partitioning or row order.
    """
    fams = F.explode(F.array(*[F.lit(f) for f in families]))
    base = (series.select(key).distinct().withColumn("family", fams)
            .withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(n_trials)))))
    params = None
    for f in families:
        m = _space_map(f, seed, key)
        params = F.when(F.col("family") == f, m) if params is None else params.when(
            F.col("family") == f, m)
    return base.select(key, "family", F.col("trial").cast("int"), params.alias("params"))


# --- grouped fitting ---------------------------------------------------------------

#: Tasks that a grouped fit is dealt over at most.
MOST_TASKS = 20_000


def spread(df: DataFrame, *cols: str, groups: int | None = None) -> DataFrame:
    """Hash-partition by the fit groups, about one group a task.

    Fit groups are tiny in bytes but heavy in CPU; left alone, adaptive
    execution would coalesce their shuffle into a few tasks.  An explicit
    partition count is kept as is, and the grouping that follows reuses
    this partitioning instead of shuffling again.  The count follows the
    number of groups, so it suits however many cores there are or will be.
    """
    ship_package(df.sparkSession)
    return df.repartition(min(max(groups or group_count(df, *cols), 1), MOST_TASKS), *cols)


def group_count(df: DataFrame, *cols: str) -> int:
    """Number of distinct values of the columns together."""
    return df.select(*cols).distinct().count()


#: Series that one group fits at most, on average, and how many series there must be for each of them.
SERIES_AT_ONCE, SERIES_PER_STEP = 4, 100


def fit_groups(df: DataFrame, key: str, series: int, candidates: int = 1) -> DataFrame:
    """Add ``batch``, a few series each if there are many, and spread the rows by family, candidate and batch."""
    at_once = min(SERIES_AT_ONCE, max(1, series // SERIES_PER_STEP))
    number = F.xxhash64(key)
    batch = number if at_once == 1 else F.pmod(number, F.lit(series // at_once))
    # Few groups share a task if there are several tasks for each.
    return spread(df.withColumn("batch", batch), "family", "candidate", "batch", groups=4 * candidates * max(series // at_once, 1))


def _fit_inputs(train: pd.DataFrame, predictors: list[str]) -> tuple:
    """Predictors, target, parameters and seed of one fit."""
    first = train.iloc[0]
    train = train.sort_values("datetime")
    return (train[predictors].to_numpy(float), train["target"].to_numpy(float), json.loads(first["params"]) or None, int(first["seed"]))


def _fit_score_folds(key: str, predictors: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        folds = [fold for _, fold in pdf.groupby([key, "fold"], dropna=False)]
        valid = [fold[fold["role"] == "validate"] for fold in folds]
        predicted = trees.predict_together(pdf["family"].iloc[0], [
            (*_fit_inputs(fold[fold["role"] == "train"], predictors), rows[predictors].to_numpy(float))
            for fold, rows in zip(folds, valid)])
        errors = [rows["target"].to_numpy(float) - found for rows, found in zip(valid, predicted)]
        return pd.DataFrame({**{name: [fold[name].iloc[0] for fold in folds] for name in (key, "candidate", "fold")},
                             "rmse": [float(np.sqrt(np.mean(err ** 2))) for err in errors],
                             "mae": [float(np.mean(np.abs(err))) for err in errors], "validate_rows": list(map(len, valid))})
    return run


def seed_column(seed: int, *parts: str) -> Column:
    """A per-group seed that depends only on the group's identity."""
    return F.xxhash64(F.lit(seed), *[F.col(p).cast("string") for p in parts]).bitwiseAND(
        F.lit((1 << 31) - 1))


def cross_validate(fold_rows: DataFrame, candidates: DataFrame, key: str,
                   predictors: Sequence[str], seed: int = 7) -> DataFrame:
    """Fit and score every candidate on every fold of every series.

    ``fold_rows``: key, fold, datetime, role ('train'/'validate'), predictors,
    target.  ``candidates``: candidate, family, params (JSON) and either the
    key column (per-series candidates) or not (shared by all series).
    Returns per (series, candidate): fold count and the mean and population
    deviation of fold RMSE and MAE.
    """
    if key in candidates.columns:
        rows = fold_rows.join(candidates.select(key, "candidate", "family", "params"), key)
    else:
        # A short fixed list shared by every series: attach it as a literal
        # array and explode it, rather than joining without keys.
        shared = [(r.candidate, r.family, r.params) for r in
                  candidates.select("candidate", "family", "params").collect()]
        options = F.array(*[F.struct(F.lit(c).alias("candidate"), F.lit(f).alias("family"),
                                     F.lit(p).alias("params")) for c, f, p in shared])
        rows = (fold_rows.withColumn("_cand", F.explode(options))
                .select("*", "_cand.*").drop("_cand"))
    rows = rows.withColumn("seed", seed_column(seed, key, "candidate", "fold"))
    schema = (f"{key} string, candidate string, fold int, rmse double, mae double, "
              "validate_rows bigint")
    cols = [key, "candidate", "family", "params", "seed", "fold", "role", "datetime",
            *predictors, "target"]
    options = group_count(candidates, "candidate") if key in candidates.columns else len(shared)
    scores = (fit_groups(rows.select(*cols), key, group_count(fold_rows, key), options)
              .groupBy("family", "candidate", "batch")
              .applyInPandas(_fit_score_folds(key, list(predictors)), schema))
    return _over_folds(scores, key)


def _score_trials(key: str, predictors: list[str]):
    def run(pdf: pd.DataFrame, trials: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or trials.empty:
            return pd.DataFrame(columns=[key, "candidate", "fold", "rmse", "mae"])
        train = pdf[pdf["role"] == "train"].sort_values("datetime")
        valid = pdf[pdf["role"] == "validate"]
        predicted = trees.predict_trials(
            trials["family"].iloc[0], train[predictors].to_numpy(float), train["target"].to_numpy(float),
            [json.loads(params) for params in trials["params"]], int(trials["seed"].iloc[0]), valid[predictors].to_numpy(float))
        errors = valid["target"].to_numpy(float) - predicted
        return pd.DataFrame({key: trials[key], "candidate": trials["candidate"], "fold": trials["fold"],
                             "rmse": np.sqrt(np.mean(errors ** 2, axis=1)), "mae": np.mean(np.abs(errors), axis=1)})
    return run


def score_trials(fold_rows: DataFrame, trials: DataFrame, key: str, predictors: Sequence[str], seed: int = 7) -> DataFrame:
    """Score many trials of one family per series, all trials of a fold together.

    ``fold_rows`` and the result are as in :func:`cross_validate`; ``trials``
    has the key, ``candidate``, ``family`` (one per series) and ``params``
    (JSON).  A fold's trials share their seed, so they are compared on the same
    random samples.
    """
    trials = trials.select(key, "candidate", "family", "params", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("fold"))
    trials = trials.withColumn("seed", seed_column(seed, key, "fold"))
    groups = group_count(fold_rows, key, "fold")
    rows = fold_rows.select(key, "fold", "role", "datetime", *predictors, "target")
    scores = (spread(rows, key, "fold", groups=groups).groupBy(key, "fold")
              .cogroup(spread(trials, key, "fold", groups=groups).groupBy(key, "fold"))
              .applyInPandas(_score_trials(key, list(predictors)), f"{key} string, candidate string, fold int, rmse double, mae double"))
    return _over_folds(scores, key)


def _over_folds(scores: DataFrame, key: str) -> DataFrame:
    """Fold count, mean and population deviation of the folds' errors per candidate."""
    return scores.groupBy(key, "candidate").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("rmse").alias("cv_rmse"), F.stddev_pop("rmse").alias("cv_rmse_std"),
        F.avg("mae").alias("cv_mae"), F.stddev_pop("mae").alias("cv_mae_std"))


def select_best(scores: DataFrame, candidates: DataFrame, key: str,
                order_col: str = "position", places: int | None = 4) -> DataFrame:
    """Per series: the candidate with the lowest CV RMSE, rounded to ``places`` if given;
    ties go to the smaller ``order_col``."""
    on = [key] if key in candidates.columns else []
    j = scores.join(candidates.select(*on, "candidate", "family", "params", order_col),
                    [*on, "candidate"])
    rank = F.struct(F.col("cv_rmse") if places is None else F.bround("cv_rmse", places), F.col(order_col))
    best = j.groupBy(key).agg(F.min_by(F.struct("candidate", "family", "params", "cv_rmse",
                                                "cv_rmse_std", "cv_mae", "cv_mae_std"),
                                       rank).alias("_b"))
    return best.select(key, "_b.*")


def fold_rows(split: DataFrame, folds: DataFrame, key: str) -> DataFrame:
    """Training rows tagged with their fold and role (a row sits in several folds)."""
    return folds.select(key, "fold", "datetime", "role").join(
        split.where(F.col("split") == "train"), [key, "datetime"])


def _refit(key: str, predictors: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        series = [own for _, own in pdf.groupby(key, dropna=False)]
        inputs = [_fit_inputs(own[own["split"] == "train"], predictors) for own in series]
        models = trees.fit_together(pdf["family"].iloc[0], inputs)
        return pd.DataFrame([tested(own, y, model) for own, (_, y, _, _), model in zip(series, inputs, models)])

    def tested(own: pd.DataFrame, y: np.ndarray, model: dict) -> dict:
        first, test = own.iloc[0], own[own["split"] == "test"]
        arrays = trees.to_arrays(model)
        pred = trees.predict(model, test[predictors].to_numpy(float)) if len(test) else np.array([])
        err = test["target"].to_numpy(float) - pred
        return {key: first[key], "candidate": first["candidate"], "family": first["family"],
                "params": first["params"], **{k: arrays[k] for k in (
                    "base_score", "rate", "depth", "part_offsets", "part_trees", "feature", "threshold",
                    "left", "right", "value", "importance")},
                "predictors": list(predictors), "train_rows": len(y),
                "target_min": float(y.min()) if len(y) else None,
                "target_max": float(y.max()) if len(y) else None,
                "test_rows": len(test),
                "test_rmse": float(np.sqrt(np.mean(err ** 2))) if len(test) else None,
                "test_mae": float(np.mean(np.abs(err))) if len(test) else None}
    return run


def refit_and_test(split: DataFrame, chosen: DataFrame, key: str,
                   predictors: Sequence[str], seed: int = 11) -> DataFrame:
    """Refit each series' chosen candidate on all its train rows and score its test rows.

    Returns one model row per series (arrays plus metadata) with test
    metrics.
    """
    rows = (split.join(chosen.select(key, "candidate", "family", "params"), key)
            .withColumn("seed", seed_column(seed, key, "candidate")))
    cols = [key, "candidate", "family", "params", "seed", "split", "datetime", *predictors,
            "target"]
    schema = (f"{key} string, candidate string, {MODEL_FIELDS}, test_rows bigint, "
              "test_rmse double, test_mae double")
    return fit_groups(rows.select(*cols), key, group_count(chosen, key)).groupBy("family", "candidate", "batch").applyInPandas(
        _refit(key, list(predictors)), schema)


def _model_from_row(row: pd.Series) -> dict:
    return trees.from_arrays({k: row[k] for k in (
        "family", "base_score", "rate", "part_offsets", "part_trees", "feature", "threshold",
        "left", "right", "value", "importance")})


def _score(key: str, passthrough: list[str]):
    def run(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or models.empty:
            return pd.DataFrame(columns=[key, *passthrough, "status", "prediction"])
        model_row = models.iloc[0]
        out = rows[[key, *passthrough]].copy()
        try:
            model = _model_from_row(model_row)
            X = rows[list(model_row["predictors"])].to_numpy(float)
            pred = trees.predict(model, X)
            if not np.all(np.isfinite(pred)):
                raise ValueError("non-finite prediction")
            out["status"] = "ok"
            out["prediction"] = pred
        except Exception:
            out["status"] = "failed"
            out["prediction"] = None
        return out
    return run


def score_rows(rows: DataFrame, models: DataFrame, key: str, passthrough: Sequence[str],
               passthrough_types: str) -> DataFrame:
    """Predict every row with its series' model; a series whose model fails to
    score gets status 'failed' and null predictions while the rest go on.
    Series without a model produce no rows."""
    schema = f"{key} string, {passthrough_types}, status string, prediction double"
    groups = group_count(models, key)
    return (spread(rows, key, groups=groups).groupBy(key).cogroup(spread(models, key, groups=groups).groupBy(key))
            .applyInPandas(_score(key, list(passthrough)), schema))


def feature_importances(models: DataFrame, key: str) -> DataFrame:
    """Impurity importance of each predictor per model, largest first."""
    pairs = models.select(key, "family", F.arrays_zip("predictors", "importance").alias("_z"))
    out = pairs.select(key, "family", F.explode("_z").alias("_p")).select(
        key, "family", F.col("_p.predictors").alias("predictor"),
        F.col("_p.importance").alias("importance"))
    w = Window.partitionBy(key).orderBy(F.desc("importance"), F.asc("predictor"))
    return out.withColumn("rank", F.row_number().over(w))
