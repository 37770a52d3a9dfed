"""Model registry tables: challengers, champions, promotion and run logs.

The registry holds one row per (name, version): ``current_stage`` is the text
'None', 'Production' or 'Archived'; ``tags`` maps ``candidate`` to
'challenger' or 'champion'; versions are whole numbers stored as text and
compare numerically.  Every operator here works on all model names at once:
per-name choices are grouped aggregations (``max_by`` over the numeric
version), never a loop over names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["name", "version", "current_stage", "tags", "run_id", "created_at"]

STAGE_NONE = "None"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"
CHALLENGER = "challenger"
CHAMPION = "champion"
DAILY_MODEL_NAME = "daily_sales_forecast_model"


def store_model_name(location: Column) -> Column:
    """``store_<store number>_forecast_model``."""
    return F.concat(F.lit("store_"), location.cast("string"), F.lit("_forecast_model"))


def version_number(col: str = "version") -> Column:
    return F.col(col).cast("long")


def is_challenger() -> Column:
    return ((F.col("current_stage") == F.lit(STAGE_NONE))
            & (F.coalesce(F.col("tags")[F.lit("candidate")], F.lit("")) == F.lit(CHALLENGER)))


def latest_challengers(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(challengers, without)``: per name its highest challenger version,
    and the names that have none."""
    best = (registry.where(is_challenger()).groupBy("name")
            .agg(F.max_by(F.struct("version", "run_id"), version_number()).alias("_c"))
            .select("name", "_c.version", "_c.run_id"))
    without = registry.select("name").distinct().join(best.select("name"), "name", "left_anti")
    return best, without


def production_models(registry: DataFrame) -> DataFrame:
    """Per name with a Production row: the highest such version, its run and
    how many Production rows the name has (more than one exposes stale stages)."""
    return (registry.where(F.col("current_stage") == F.lit(STAGE_PRODUCTION))
            .groupBy("name")
            .agg(F.max_by(F.struct("version", "run_id"), version_number()).alias("_p"),
                 F.count(F.lit(1)).alias("production_count"))
            .select("name", "_p.version", "_p.run_id", "production_count"))


def with_candidate_tag(tags: Column, role: str) -> Column:
    """``tags`` with ``candidate`` set to ``role``, other tags kept."""
    base = F.coalesce(tags, F.create_map().cast("map<string,string>"))
    rest = F.map_filter(base, lambda k, v: k != F.lit("candidate"))
    return F.map_concat(rest, F.create_map(F.lit("candidate"), F.lit(role)))


def register_challengers(registry: DataFrame, names: DataFrame, run_token: str,
                         created_at) -> DataFrame:
    """New challenger rows, one per name in ``names``.

    The version is one above the name's highest existing version ('1' for a
    new name); the run id is derived from name, version and ``run_token``.
    """
    top = registry.groupBy("name").agg(F.max(version_number()).alias("_top"))
    new = names.select("name").distinct().join(top, "name", "left")
    version = (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("string")
    return new.select(
        "name", version.alias("version"), F.lit(STAGE_NONE).alias("current_stage"),
        F.create_map(F.lit("candidate"), F.lit(CHALLENGER)).alias("tags"),
        F.md5(F.concat_ws("/", F.col("name"), version, F.lit(run_token))).alias("run_id"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"))


def promote_without_champion(registry: DataFrame) -> DataFrame:
    """Registry after promoting the newest challenger of names with no champion."""
    has_prod = (registry.where(F.col("current_stage") == F.lit(STAGE_PRODUCTION))
                .select("name").distinct())
    challengers, _ = latest_challengers(registry)
    winners = (challengers.join(has_prod, "name", "left_anti")
               .select("name", "version", F.lit(True).alias("_win")))
    return _restage(registry, winners)


def _restage(registry: DataFrame, winners: DataFrame) -> DataFrame:
    joined = registry.join(winners, ["name", "version"], "left")
    win = F.coalesce(F.col("_win"), F.lit(False))
    stage = F.when(win, F.lit(STAGE_PRODUCTION)).otherwise(F.col("current_stage"))
    tags = F.when(win, with_candidate_tag(F.col("tags"), CHAMPION)).otherwise(F.col("tags"))
    return joined.select("name", "version", stage.alias("current_stage"), tags.alias("tags"),
                         "run_id", "created_at")


def promotion_decisions(challengers: DataFrame, champions: DataFrame) -> DataFrame:
    """Promote when there is no champion, the champion failed to score, or the
    challenger's test RMSE is strictly lower.

    ``challengers``: name, version, rmse.  ``champions``: name, version, rmse
    (null when it failed to score).  NaN never wins: Spark orders it above
    every number, so it is treated as a failed score.
    """
    ch = challengers.select("name", F.col("version").alias("challenger_version"),
                            F.col("rmse").alias("challenger_rmse"))
    cp = champions.select("name", F.col("version").alias("champion_version"),
                          F.when(~F.isnan("rmse"), F.col("rmse")).alias("champion_rmse"))
    joined = ch.join(cp, "name", "left")
    c_rmse = F.when(~F.isnan("challenger_rmse"), F.col("challenger_rmse"))
    reason = (F.when(F.col("champion_version").isNull(), F.lit("no champion"))
              .when(F.col("champion_rmse").isNull(), F.lit("champion failed to score"))
              .when(c_rmse < F.col("champion_rmse"), F.lit("lower test rmse"))
              .otherwise(F.lit("champion kept")))
    return joined.select(
        "name", "challenger_version", "challenger_rmse", "champion_version", "champion_rmse",
        (reason != F.lit("champion kept")).alias("promote"), reason.alias("reason"))


def apply_promotions(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Registry after the decisions.

    A promoted challenger becomes Production tagged champion and the name's
    previous Production rows become Archived; a challenger that lost becomes
    Archived.  Archived rows keep their tags.
    """
    d = decisions.select("name", F.col("challenger_version").alias("version"), "promote")
    promoted_names = decisions.where("promote").select("name", F.lit(True).alias("_pn"))
    joined = (registry.join(d, ["name", "version"], "left")
              .join(promoted_names, "name", "left"))
    promote = F.coalesce(F.col("promote"), F.lit(False))
    decided = F.col("promote").isNotNull()
    old_prod = (F.coalesce(F.col("_pn"), F.lit(False)) & ~decided
                & (F.col("current_stage") == F.lit(STAGE_PRODUCTION)))
    stage = (F.when(decided & promote, F.lit(STAGE_PRODUCTION))
             .when(decided, F.lit(STAGE_ARCHIVED))
             .when(old_prod, F.lit(STAGE_ARCHIVED))
             .otherwise(F.col("current_stage")))
    tags = F.when(decided & promote, with_candidate_tag(F.col("tags"), CHAMPION)).otherwise(
        F.col("tags"))
    return joined.select("name", "version", stage.alias("current_stage"), tags.alias("tags"),
                         "run_id", "created_at")


def run_log(runs: DataFrame, id_col: str = "run_id") -> DataFrame:
    """Key-value rows (run_id, key, value) of every other column of ``runs``."""
    cols = [c for c in runs.columns if c != id_col]
    as_text = runs.select(id_col, *[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([id_col], cols, "key", "value")


def dataset_fingerprint(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, cells and an 8-hex-digit digest independent of row order.

    The digest hashes every row, adds the hashes as an exact decimal (so order
    and partitioning cannot matter), and takes the MD5 of that sum, the row
    count and the column names.
    """
    names = ",".join(df.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                F.sum(row_hash).alias("_hsum"))
    digest = F.substring(F.md5(F.concat_ws("|", F.col("_hsum").cast("string"),
                                           F.col("row_count").cast("string"), F.lit(names))),
                         1, 8)
    return agg.select(*keys, "row_count",
                      (F.col("row_count") * F.lit(len(df.columns))).alias("cell_count"),
                      digest.alias("digest"))
