"""Registry jobs: register challengers, find challengers and champions,
promote, log runs, and the end-to-end train-and-promote runs.

Each job starts from the registry table in ``tables_dir`` (``model_versions``)
and writes the registry it produces as a new numbered snapshot, never over
the one it read.  Model artifacts live in an append-only model store keyed by
run id; a champion whose artifact cannot be found or scored fails to score,
and a failed champion is replaced by its challenger.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import forecast as fc
from shelfcast.operators import registry as reg
from shelfcast.operators.timeseries import latest_rows
from shelfcast.plans.features import daily_features, store_features
from shelfcast.plans.forecasting import (
    KEY,
    daily_split_rows,
    materialize,
    store_split_rows,
    train_models,
)
from shelfcast.session import table_path
from shelfcast.sources.tables import read_table, write_parquet

DAILY_KEY = "series"
DAILY_SERIES = "all"


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions").select(*reg.REGISTRY_COLUMNS)


def _standing_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the training runs over one input folder keep their registry."""
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"standing_registry/{source}")


def _run_token() -> tuple[str, dt.datetime]:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return uuid.uuid4().hex, now


def register_challengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One new challenger version per store model name and the daily model."""
    registry = _registry(spark, tables_dir)
    stores = read_table(spark, tables_dir, "stores")
    names = stores.select(reg.store_model_name(F.col("store_nbr")).alias("name")).unionByName(
        spark.range(1).select(F.lit(reg.DAILY_MODEL_NAME).alias("name")))
    token, now = _run_token()
    new = reg.register_challengers(registry, names, token, now)
    return new.select("name", "version", "current_stage", "tags", "run_id")


def latest_challengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's newest challenger awaiting a decision; names without one are reported."""
    best, without = reg.latest_challengers(_registry(spark, tables_dir))
    write_parquet(without, table_path(spark, "names_without_challenger"))
    return best


def production_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Production version each name serves, with the count of Production rows."""
    return reg.production_models(_registry(spark, tables_dir))


# --- artifacts ------------------------------------------------------------------------

def model_store_path(spark: SparkSession) -> str:
    return table_path(spark, "model_store")


def save_artifacts(spark: SparkSession, models: DataFrame) -> None:
    """Append model rows (with name, version and run id) to the model store."""
    models.write.mode("append").parquet(model_store_path(spark))


# --- train, register, promote -----------------------------------------------------------


def _store_names(split: DataFrame) -> DataFrame:
    return split.select(KEY).distinct().select(
        KEY, reg.store_model_name(F.col(KEY)).alias("name"))


def _daily_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(daily_split_rows(spark, tables_dir).withColumn(
        DAILY_KEY, F.lit(DAILY_SERIES)))


def _daily_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(DAILY_SERIES, reg.DAILY_MODEL_NAME)],
                                 f"{DAILY_KEY} string, name string")


# --- decisions on the screening models ----------------------------------------------------
