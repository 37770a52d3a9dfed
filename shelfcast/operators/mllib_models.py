"""One large model with Spark MLlib, for training sets too big for one task.

The per-series learners fit one store's days inside a task; a single model
over all rows (a pooled model across stores, say) is fitted with MLlib's
distributed tree ensembles instead.  The family parameters are mapped onto
MLlib's: ``n_estimators`` to ``numTrees``/``maxIter``, ``max_depth`` to
``maxDepth`` (MLlib stops at 30), ``learning_rate`` to ``stepSize``,
``subsample`` to ``subsamplingRate``, ``min_child_weight`` to
``minInstancesPerNode`` and ``colsample_bytree`` to the per-node feature
fraction.  Parameters MLlib cannot express (L1/L2 leaf penalties, minimum
split gain) are rejected unless they are zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from shelfcast.functions import trees

MLLIB_MAX_DEPTH = 30


def _depth(value) -> int:
    if value is None or int(value) > MLLIB_MAX_DEPTH:
        raise ValueError(f"MLlib grows trees to a depth of {MLLIB_MAX_DEPTH} at most, not {value}")
    return int(value)


def forest_estimator(params: dict | None, features: str, label: str, seed: int):
    p = trees.resolve_params(trees.RANDOM_FOREST, params)
    return RandomForestRegressor(
        featuresCol=features, labelCol=label, numTrees=int(p["n_estimators"]),
        maxDepth=_depth(p["max_depth"]), minInstancesPerNode=1,
        featureSubsetStrategy="all", bootstrap=True, seed=seed, cacheNodeIds=True)


def boosted_estimator(params: dict | None, features: str, label: str, seed: int):
    p = trees.resolve_params(trees.BOOSTED_TREES, params)
    for name in ("gamma", "reg_alpha"):
        if float(p[name]) != 0.0:
            raise ValueError(f"{name} has no MLlib counterpart")
    return GBTRegressor(
        featuresCol=features, labelCol=label, lossType="squared",
        maxIter=int(p["n_estimators"]), maxDepth=_depth(p["max_depth"]),
        stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
        minInstancesPerNode=max(1, int(p["min_child_weight"])),
        featureSubsetStrategy=str(float(p["colsample_bytree"])), seed=seed,
        cacheNodeIds=True)


def fit_pipeline(train: DataFrame, predictors: Sequence[str], label: str, family: str,
                 params: dict | None = None, seed: int = 0) -> PipelineModel:
    """Assemble the predictors into a vector and fit the family's MLlib ensemble."""
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="_features",
                                handleInvalid="keep")
    make = forest_estimator if family == trees.RANDOM_FOREST else boosted_estimator
    estimator = make(params, "_features", label, seed)
    # MLlib passes over the training rows once per tree level; keep them cached.
    cached = train.cache()
    try:
        return Pipeline(stages=[assembler, estimator]).fit(cached)
    finally:
        cached.unpersist()


def feature_importances(model: PipelineModel, predictors: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importance per predictor, largest first."""
    weights = model.stages[-1].featureImportances.toArray()
    return sorted(zip(predictors, map(float, weights)), key=lambda kv: -kv[1])
