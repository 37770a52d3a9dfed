"""Series operators, fold layout, model selection and the tree learner."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import trees
from shelfcast.functions.calendar import calendar_features
from shelfcast.operators import forecast as fc
from shelfcast.operators.records import all_store_days, sales_records, store_days
from shelfcast.operators.timeseries import (
    chronological_split,
    fill_calendar,
    history_features,
    walk_forward_folds,
)


def _series(spark, days, store="s1"):
    rows = [(store, dt.datetime(2024, 1, d), float(d)) for d in days]
    return spark.createDataFrame(rows, "location_id string, datetime timestamp_ntz, quantity double")


def test_sparse_and_dense_history_features(spark):
    days = [d for d in range(1, 11) if d != 4]
    sparse = history_features(calendar_features(_series(spark, days)), ["location_id"],
                              "quantity")
    got = {r.datetime.day: r for r in sparse.collect()}
    assert sorted(got) == [9, 10]
    assert (got[9].day_of_week, got[9].lag_1, got[9].lag_7) == (1, 8.0, 1.0)
    assert math.isclose(got[9].rolling_mean_7, 40 / 7)
    assert math.isclose(got[10].rolling_mean_7, 48 / 7)
    dense = fill_calendar(_series(spark, days), ["location_id"], "quantity")
    dense = history_features(calendar_features(dense), ["location_id"], "quantity")
    got = {r.datetime.day: r for r in dense.collect()}
    assert sorted(got) == [8, 9, 10]
    assert (got[8].day_of_week, got[8].lag_1, got[8].lag_7) == (0, 7.0, 1.0)
    assert math.isclose(got[8].rolling_mean_7, 31 / 7)
    assert math.isclose(got[10].rolling_mean_7, 45 / 7)


def test_day_totals_truncate_times_and_treat_nan_as_missing(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 9), 1.0, 7), (2, dt.datetime(2024, 1, 1, 10), 2.0, 7),
            (3, dt.datetime(2024, 1, 2, 11), 4.0, 7), (4, dt.datetime(2024, 1, 3, 9), 8.0, 7),
            (4, dt.datetime(2024, 1, 3, 9), 8.0, 7),          # a re-delivered copy
            (5, dt.datetime(2024, 1, 3, 9), float("nan"), 9),
            (6, dt.datetime(2024, 1, 3, 9), 5.0, None)]
    df = spark.createDataFrame(rows, "id long, date timestamp_ntz, unit_sales double, "
                                     "store_nbr long")
    records = sales_records(df)
    daily = {r.datetime.day: r.total_sales for r in all_store_days(records).collect()}
    assert daily == {1: 3.0, 2: 4.0, 3: 13.0}
    per_store = {(r.location_id, r.datetime.day): r.quantity for r in store_days(records).collect()}
    assert per_store[("9", 3)] == 0.0
    assert all(k[0] is not None for k in per_store)


def test_split_and_fold_sizes(spark):
    df = _series(spark, range(1, 29)).unionByName(
        spark.range(173).select(F.lit("big").alias("location_id"),
                                F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0,0,0,cast(id as int))")
                                .alias("datetime"), F.col("id").cast("double").alias("quantity")))
    split = chronological_split(df, ["location_id"])
    counts = {(r.location_id, r.split): r["count"] for r in
              split.groupBy("location_id", "split").count().collect()}
    assert counts[("big", "train")] == 138 and counts[("big", "test")] == 35
    train = split.where((F.col("location_id") == "big") & (F.col("split") == "train"))
    folds, short = walk_forward_folds(train, ["location_id"], 5)
    sizes = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert [sizes[(i, "train")] for i in range(1, 6)] == [23, 46, 69, 92, 115]
    assert all(sizes[(i, "validate")] == 23 for i in range(1, 6))
    assert short.count() == 0
    tiny = split.where((F.col("location_id") == "s1") & (F.col("split") == "train")).limit(5)
    folds, short = walk_forward_folds(tiny, ["location_id"], 5)
    assert folds.count() == 0 and short.collect()[0].location_id == "s1"


def test_selection_rounds_to_four_places_and_prefers_the_forest(spark):
    scores = spark.createDataFrame([("s", "random_forest", 1.00004, 0.0, 1.0, 0.0),
                                    ("s", "boosted_trees", 1.00001, 0.0, 1.0, 0.0)],
                                   "location_id string, candidate string, cv_rmse double, "
                                   "cv_rmse_std double, cv_mae double, cv_mae_std double")
    best = fc.select_best(scores, fc.default_candidates(spark), "location_id").collect()[0]
    assert best.family == "random_forest"


def test_trials_are_seeded_bounded_and_complete(spark):
    stores = spark.createDataFrame([(f"{i}",) for i in range(6)], "location_id string")
    a = fc.sample_trials(stores, "location_id", n_trials=50, seed=3)
    b = fc.sample_trials(stores.repartition(5), "location_id", n_trials=50, seed=3)
    rows_a = {(r.location_id, r.family, r.trial): r.params for r in a.collect()}
    rows_b = {(r.location_id, r.family, r.trial): r.params for r in b.collect()}
    assert rows_a == rows_b and len(rows_a) == 6 * 2 * 50
    for (_, family, _), params in rows_a.items():
        space = trees.SPACES[family]
        assert set(params) == set(space)
        for name, (kind, lo, hi) in space.items():
            assert lo <= params[name] <= hi
            if kind == "int":
                assert params[name] == int(params[name])
    other = {(r.location_id, r.family, r.trial): r.params for r in
             fc.sample_trials(stores, "location_id", n_trials=50, seed=4).collect()}
    assert other != rows_a


def _weekly(n, seed):
    rng = np.random.default_rng(seed)
    dow = np.arange(n) % 7
    y = 20 + 15 * (dow >= 5) + rng.normal(0, 1, n)
    lag1 = np.r_[y[0], y[:-1]]
    X = np.c_[y, dow, np.ones(n), (dow >= 5), lag1, np.r_[y[:7], y[:-7]], np.full(n, y.mean())]
    target = np.r_[y[1:], y[-1]]
    return X[:-1], target[:-1]


@pytest.mark.parametrize("family", [trees.RANDOM_FOREST, trees.BOOSTED_TREES])
def test_learner_is_seeded_round_trips_and_beats_naive(family):
    X, y = _weekly(300, 0)
    a = trees.fit(family, X[:240], y[:240], None, 5)
    b = trees.fit(family, X[:240], y[:240], None, 5)
    pa = trees.predict(a, X[240:])
    assert np.array_equal(pa, trees.predict(b, X[240:]))
    restored = trees.from_arrays(json.loads(json.dumps(trees.to_arrays(a))))
    assert np.allclose(pa, trees.predict(restored, X[240:]))
    model_rmse = np.sqrt(np.mean((pa - y[240:]) ** 2))
    naive_rmse = np.sqrt(np.mean((X[240:, 0] - y[240:]) ** 2))
    assert model_rmse < naive_rmse
    assert math.isclose(float(np.sum(a["importance"])), 1.0)


def test_forest_predictions_stay_in_target_range():
    X, y = _weekly(200, 1)
    m = trees.fit(trees.RANDOM_FOREST, X, y, None, 2)
    p = trees.predict(m, X * 3)
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9


def test_unknown_parameters_are_rejected():
    with pytest.raises(ValueError):
        trees.resolve_params(trees.RANDOM_FOREST, {"learning_rate": 0.1})


def test_store_models_are_isolated(spark):
    def rows(scale_b):
        out = []
        for store, scale in (("a", 1.0), ("b", scale_b)):
            X, y = _weekly(150, 3)
            for i in range(len(y)):
                out.append((store, dt.datetime(2020, 1, 1) + dt.timedelta(days=i),
                            *[float(v) * scale for v in X[i]], float(y[i]) * scale))
        cols = ", ".join(f"{p} double" for p in fc.PREDICTORS)
        df = spark.createDataFrame(out, f"location_id string, datetime timestamp_ntz, {cols}, "
                                        "target double")
        return chronological_split(df, ["location_id"])

    def scores(split):
        folds, _ = walk_forward_folds(split.where(F.col("split") == "train"), ["location_id"])
        cv = fc.cross_validate(fc.fold_rows(split, folds, "location_id"),
                               fc.default_candidates(spark), "location_id", fc.PREDICTORS)
        return {(r.location_id, r.candidate): r.cv_rmse for r in cv.collect()}

    first, second = scores(rows(1.0)), scores(rows(2.0))
    assert {k: v for k, v in first.items() if k[0] == "a"} == \
        {k: v for k, v in second.items() if k[0] == "a"}
    assert first[("b", "random_forest")] != second[("b", "random_forest")]


@pytest.mark.parametrize("family", [trees.RANDOM_FOREST, trees.BOOSTED_TREES])
def test_trees_separate_neighbours_among_many_values(family):
    X = np.arange(500.0)[:, None]
    for step in (101, 250, 333):
        model = trees.fit(family, X, np.where(X[:, 0] < step, 0.0, 100.0), None, 3)
        below, above = trees.predict(model, X[step - 1:step + 1])
        assert below < 50 < above


@pytest.mark.parametrize("family", [trees.RANDOM_FOREST, trees.BOOSTED_TREES])
def test_trials_in_lock_step_equal_single_fits(family):
    rng = np.random.default_rng(8)
    X = np.c_[rng.normal(100, 20, 150), rng.integers(0, 7, 150), rng.normal(0, 1, 150)]
    y = X[:, 0] + 10 * (X[:, 1] > 4) + rng.normal(0, 5, 150)
    draw = {"int": lambda low, high: float(rng.integers(low, high + 1)), "float": rng.uniform}
    trials = [{name: draw[kind](low, high) for name, (kind, low, high) in trees.SPACES[family].items()} for _ in range(6)]
    together = trees.predict_trials(family, X[:120], y[:120], trials, 4, X[120:])
    for params, predicted in zip(trials, together):
        assert np.allclose(predicted, trees.predict(trees.fit(family, X[:120], y[:120], params, 4), X[120:]), rtol=1e-12)


@pytest.mark.parametrize("family", [trees.RANDOM_FOREST, trees.BOOSTED_TREES])
def test_series_fitted_together_get_the_models_they_get_alone(family, monkeypatch):
    rng = np.random.default_rng(3)
    series = []
    for n, scale in ((40, 1e-6), (90, 1.0), (150, 1e9)):
        X = np.round(rng.normal(size=(n + 20, 4)), 1)
        series.append((X[:n], scale * (X[:n, 0] + rng.normal(size=n)), {"n_estimators": 12 + n // 40, "max_depth": 5}, n, X[n:]))
    calls, grow = [], trees.grow
    monkeypatch.setattr(trees, "grow", lambda *args: calls.append(1) or grow(*args))
    models, predicted = trees.fit_together(family, [own[:4] for own in series]), trees.predict_together(family, series)
    if family == trees.BOOSTED_TREES:
        assert len(calls) == 2 * 15  # one step a round, however many series
    for (*own, rows), model, found in zip(series, models, predicted):
        alone = trees.fit(family, *own)
        assert json.dumps(trees.to_arrays(model)) == json.dumps(trees.to_arrays(alone))
        assert np.array_equal(found, trees.predict(alone, rows))


def test_all_trees_of_a_forest_grow_in_one_go_and_are_the_same_in_parts(monkeypatch):
    X, y = _weekly(300, 4)
    calls, grow = [], trees.grow
    monkeypatch.setattr(trees, "grow", lambda *args: calls.append(1) or grow(*args))
    together = trees.to_arrays(trees.fit(trees.RANDOM_FOREST, X, y, None, 9))
    assert len(calls) == 1
    monkeypatch.setattr(trees, "ROWS_AT_ONCE", 1)
    assert json.dumps(trees.to_arrays(trees.fit(trees.RANDOM_FOREST, X, y, None, 9))) == json.dumps(together)
    assert len(calls) == 1 + 7 and sum(together["part_trees"]) == 100


def test_trees_are_right_with_few_columns_and_heavy_children():
    """The best split, checked one by one, among the chosen columns only."""
    rng = np.random.default_rng(6)
    X, y = np.round(rng.normal(size=(60, 4)), 1), rng.integers(-50, 50, 60).astype(float)
    mask = np.array([[True, False, True, True], [False, True, False, False]])
    grown, _, leaves = trees.grow(trees.Grove([trees.Binned(X)] * 2), np.tile(y, 2), np.ones(120), 1.0, mask, True, 1, 0.0, 8.0, 0.5)
    for tree, columns in enumerate(mask):
        found = {}
        for column in np.flatnonzero(columns):
            for cut in trees.make_cuts(X)[column]:
                left = X[:, column] <= cut
                if 8 <= left.sum() <= 52:
                    found[column, cut] = sum(y[side].sum() ** 2 / (side.sum() + 0.5) for side in (left, ~left))
        best = max(found, key=found.get)
        assert (grown["feature"][tree], grown["threshold"][tree]) == best
        left = X[:, best[0]] <= best[1]
        assert np.array_equal(leaves[60 * tree:60 * tree + 60] == grown["left"][tree], left)
        assert np.isclose(grown["value"][grown["left"][tree]], y[left].sum() / (left.sum() + 0.5))
