"""Series operators: gap filling, lags, rolling means, labels, splits, folds.

Every operator takes the series key columns ``keys`` (empty for the single
all-store series) and a time column, so the global and per-store flows share
code.  Windows partition by ``keys``: a partition holds one row per day of
one series, so its size is bounded by the calendar, never by the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], time_col: str = "datetime"):
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(time_col)


def fill_calendar(df: DataFrame, keys: Sequence[str], value_col: str,
                  time_col: str = "datetime", fill: float = 0.0) -> DataFrame:
    """Insert every missing day between a series' first and last day.

    Inserted rows carry ``fill`` in ``value_col``; other columns are null.
    The calendar is generated per series from its bounds and joined back on
    the series key and day, which the input's own aggregation already
    partitions by.
    """
    bounds = df.groupBy(*keys).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    calendar = bounds.select(
        *keys,
        F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day"),
    ).select(*keys, F.col("_day").cast("timestamp_ntz").alias(time_col))
    filled = calendar.join(df, on=[*keys, time_col], how="left")
    filled = filled.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(fill)))
    return filled.select(*df.columns)


def lag_features(df: DataFrame, keys: Sequence[str], value_col: str,
                 lags: Sequence[int] = (1, 7), time_col: str = "datetime") -> DataFrame:
    """Add ``lag_<k>``: the value ``k`` rows earlier in the series."""
    w = series_window(keys, time_col)
    for k in lags:
        df = df.withColumn(f"lag_{k}", F.lag(value_col, k).over(w).cast("double"))
    return df


def rolling_mean(df: DataFrame, keys: Sequence[str], value_col: str, size: int = 7,
                 time_col: str = "datetime") -> DataFrame:
    """Add ``rolling_mean_<size>``: mean of this row and the ``size - 1`` before.

    Null until the series has ``size`` rows, like a full-window mean.
    """
    frame = series_window(keys, time_col).rowsBetween(-(size - 1), 0)
    mean = F.when(F.count(value_col).over(frame) == size, F.avg(value_col).over(frame))
    return df.withColumn(f"rolling_mean_{size}", mean.cast("double"))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def history_features(df: DataFrame, keys: Sequence[str], value_col: str,
                     time_col: str = "datetime") -> DataFrame:
    """Lags 1 and 7 and the seven-row mean, dropping the warm-up rows.

    All three windows share one partitioning and ordering, so Spark computes
    them in a single sort per series.
    """
    out = lag_features(df, keys, value_col, (1, 7), time_col)
    out = rolling_mean(out, keys, value_col, 7, time_col)
    return drop_incomplete(out, ["lag_1", "lag_7", "rolling_mean_7"])


def next_step_target(df: DataFrame, keys: Sequence[str], value_col: str,
                     target: str = "target", time_col: str = "datetime") -> DataFrame:
    """Add the next row's value as ``target``; each series' last row is dropped."""
    w = series_window(keys, time_col)
    out = df.withColumn(target, F.lead(value_col, 1).over(w).cast("double"))
    return out.where(F.col(target).isNotNull())


def chronological_split(df: DataFrame, keys: Sequence[str], fraction: float = 0.8,
                        time_col: str = "datetime", split_col: str = "split") -> DataFrame:
    """The first ``floor(n * fraction)`` rows of each series are 'train', the rest 'test'."""
    w = series_window(keys, time_col)
    whole = Window.partitionBy(*keys)
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(whole)
    cut = F.floor(n * F.lit(fraction))
    return df.withColumn(split_col, F.when(rn <= cut, F.lit("train")).otherwise(F.lit("test")))


def walk_forward_folds(train: DataFrame, keys: Sequence[str], k: int = 5,
                       test_size: int | None = None, time_col: str = "datetime"
                       ) -> tuple[DataFrame, DataFrame]:
    """Expanding-window folds of each series.

    With ``t = test_size or n // (k + 1)``, fold ``i`` (1..k) trains on rows
    ``1 .. n - (k - i + 1) * t`` and validates on the next ``t``.  Returns
    ``(folds, short)``: the fold rows with a ``fold`` and ``role`` column, and
    the series too short for ``k`` folds (``t == 0``) with their length.
    """
    w = series_window(keys, time_col)
    whole = Window.partitionBy(*keys)
    numbered = (train.withColumn("_rn", F.row_number().over(w))
                .withColumn("_n", F.count(F.lit(1)).over(whole)))
    t = F.lit(test_size) if test_size else F.floor(F.col("_n") / F.lit(k + 1))
    numbered = numbered.withColumn("_t", t.cast("long"))
    exploded = numbered.where(F.col("_t") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    train_end = F.col("_n") - (F.lit(k + 1) - F.col("fold")) * F.col("_t")
    role = (F.when(F.col("_rn") <= train_end, F.lit("train"))
            .when(F.col("_rn") <= train_end + F.col("_t"), F.lit("validate")))
    folds = (exploded.withColumn("role", role).where(F.col("role").isNotNull())
             .withColumn("fold", F.col("fold").cast("int"))
             .drop("_rn", "_n", "_t"))
    short = (train.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
             .where(F.floor(F.col("rows") / F.lit(k + 1)) == 0) if not test_size
             else train.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.lit(False)))
    return folds, short


def latest_rows(df: DataFrame, keys: Sequence[str], time_col: str = "datetime") -> DataFrame:
    """The newest row of each series, all columns unchanged.

    ``max_by`` over a struct is a hash aggregation with a map-side partial
    step, so no series is ever sorted or gathered whole.
    """
    row = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(time_col)).alias("_row")
    agg = df.groupBy(*keys).agg(row) if keys else df.agg(row)
    return agg.select("_row.*")


def first_rows(df: DataFrame, keys: Sequence[str], n: int, time_col: str = "datetime"
               ) -> DataFrame:
    """The ``n`` oldest rows of each series."""
    rn = F.row_number().over(series_window(keys, time_col))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def order_series(df: DataFrame, keys: Sequence[str], time_col: str = "datetime",
                 limit: int | None = None) -> DataFrame:
    """Sort by series key and time, optionally keeping the first ``limit`` rows."""
    out = df.orderBy(*keys, time_col)
    return out.limit(limit) if limit is not None else out
