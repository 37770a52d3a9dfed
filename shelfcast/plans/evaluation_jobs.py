"""Evaluation jobs over the forecasting and sales tables.

Forecast metrics score the naive next-day forecast on every store's test
rows (the baseline any model must beat).  The association, gain, calibration
and classification reports look at promotions: how promoted records relate
to sales, and how well an item's historical promotion rate predicts whether
a later record is promoted.  Ranking metrics ask whether each store's past
best-sellers stay its best-sellers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as ev
from shelfcast.operators import forecast as fc
from shelfcast.operators.records import sales_records
from shelfcast.operators.registry import dataset_fingerprint as fingerprint
from shelfcast.operators.timeseries import walk_forward_folds
from shelfcast.plans.forecasting import KEY, SPLIT_COLUMNS, materialize, store_split_rows
from shelfcast.sources.tables import read_table

SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion",
                 "loaded_at"]
# Records before this day are history; records on or after it are scored.
HOLDOUT_START = dt.date(2017, 1, 1)
TOP_K = 10


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_records(read_table(spark, tables_dir, "store_sales"), SALES_COLUMNS)


def _naive_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = store_split_rows(spark, tables_dir).where(F.col("split") == "test")
    return test.withColumn("prediction", F.col("total_sales"))


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard regression metrics of the naive next-day forecast per store."""
    return ev.regression_report(_naive_test(spark, tables_dir), [KEY])


def traffic_weighted_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics of the naive forecast, each store's day weighted by its receipts.

    Days without receipts are counted in ``skipped_rows`` and weigh nothing.
    """
    receipts = read_table(spark, tables_dir, "store_traffic").groupBy(
        F.col("store_nbr").cast("string").alias(KEY), F.col("date").alias("_day")).agg(
        F.max("transactions").alias("_receipts"))
    rows = (_naive_test(spark, tables_dir).withColumn("_day", F.to_date("datetime"))
            .join(receipts, [KEY, "_day"], "left")
            .withColumn("month_year", F.date_format("_day", "yyyy-MM")))
    rows = materialize(rows.select("month_year", "target", "prediction", "_receipts"))
    weighs = F.coalesce(F.col("_receipts") > 0, F.lit(False))
    months = rows.groupBy("month_year").agg(F.count_if(weighs).alias("example_count"),
                                            F.count_if(~weighs).alias("skipped_rows"))
    report = ev.regression_report(rows.where(weighs), ["month_year"], weight="_receipts")
    return months.join(report.drop("example_count"), "month_year", "left")


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary across stores of the naive forecast's RMSE and MAE."""
    # The per-store errors are tiny; checkpointing them keeps the percentile
    # passes from recomputing the feature pipeline.
    errors = materialize(fc.naive_errors(_naive_test(spark, tables_dir), [KEY]))
    scores = errors.select(KEY, "rmse", "mae").unpivot([KEY], ["rmse", "mae"], "metric",
                                                        "value")
    return ev.score_summary(scores, "metric", "value", metrics_bound=2)


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, cell count and order-free digest of each store's test split."""
    test = store_split_rows(spark, tables_dir).where(F.col("split") == "test")
    return fingerprint(test.select(*[c for c in SPLIT_COLUMNS if c != "split"]), [KEY])


def impute_mean_or_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records with missing quantities, promotion flags and stores filled."""
    return ev.impute_mean_or_mode(_records(spark, tables_dir), ["unit_sales"],
                                  ["onpromotion", "store_nbr"])


def promotion_sales_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPMI of 'record is promoted' and 'record sold more than 10 units'."""
    r = _records(spark, tables_dir)
    a = F.coalesce(F.col("onpromotion"), F.lit(False))
    b = F.coalesce(F.col("unit_sales") > 10, F.lit(False))
    return ev.filter_association(r, a, b)


def naive_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A metric log: the naive forecast's RMSE and MAE on each walk-forward fold.

    run_id is the store's naive run, the step the fold number and the
    timestamp the end of the fold's validation window.
    """
    split = store_split_rows(spark, tables_dir)
    train = split.where(F.col("split") == "train")
    folds, _ = walk_forward_folds(train, [KEY], 5)
    valid = folds.where(F.col("role") == "validate")
    e = F.col("target") - F.col("total_sales")
    per_fold = valid.groupBy(KEY, "fold").agg(
        F.max("datetime").alias("timestamp"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))
    log = per_fold.unpivot([KEY, "fold", "timestamp"], ["rmse", "mae"], "key", "value")
    return log.select(F.concat(F.lit("naive/"), F.col(KEY)).alias("run_id"), "key",
                      F.col("fold").cast("long").alias("step"), "timestamp", "value")


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value per run and metric key of the naive walk-forward log."""
    return ev.latest_metrics(naive_fold_metrics(spark, tables_dir))


def gain_and_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of promoted records captured when records are ranked by units sold."""
    r = _records(spark, tables_dir).where(F.col("unit_sales").isNotNull())
    labelled = r.select("id", "unit_sales",
                        F.coalesce(F.col("onpromotion"), F.lit(False)).alias("promoted"))
    return ev.gain_and_lift(labelled, "promoted", "unit_sales", "id")


def promotion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later records scored with their item's promotion rate in the history period.

    Only records with a known promotion flag count; those of items with no
    history have no score.
    """
    r = _records(spark, tables_dir).where(F.col("onpromotion").isNotNull())
    history = r.where(F.col("date") < F.lit(HOLDOUT_START))
    rates = history.groupBy("item_nbr").agg(
        F.avg(F.col("onpromotion").cast("double")).alias("probability"))
    later = r.where(F.col("date") >= F.lit(HOLDOUT_START))
    return later.join(rates, "item_nbr", "left").select(
        "id", "store_nbr", "item_nbr", "probability",
        F.col("onpromotion").cast("int").alias("label"))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of historical item promotion rates against later promotions."""
    return ev.calibration_bins(promotion_propensity(spark, tables_dir), "label", "probability")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per store of 'promoted when the rate >= 0.5'."""
    scored = promotion_propensity(spark, tables_dir).withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int"))
    return ev.classification_report(scored.where(F.col("store_nbr").isNotNull()),
                                    ["store_nbr"], "label", "prediction", 1)


def _top_items(records: DataFrame, k: int) -> DataFrame:
    totals = records.groupBy("store_nbr", "item_nbr").agg(
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("units"))
    w = Window.partitionBy("store_nbr").orderBy(F.desc("units"), F.asc("item_nbr"))
    ranked = totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.groupBy("store_nbr").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "item_nbr"))),
                    lambda s: s["item_nbr"]).alias("items"))


def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: do the history period's top-10 items remain the top-10 later?"""
    r = _records(spark, tables_dir).where(F.col("store_nbr").isNotNull())
    retrieved = _top_items(r.where(F.col("date") < F.lit(HOLDOUT_START)), TOP_K)
    relevant = _top_items(r.where(F.col("date") >= F.lit(HOLDOUT_START)), TOP_K)
    pairs = (retrieved.withColumnRenamed("items", "retrieved")
             .join(relevant.withColumnRenamed("items", "relevant"), "store_nbr", "full")
             .select("store_nbr",
                     F.coalesce("retrieved", F.array().cast("array<bigint>")).alias("retrieved"),
                     F.coalesce("relevant", F.array().cast("array<bigint>")).alias("relevant")))
    return ev.ranking_metrics(pairs, "retrieved", "relevant", TOP_K)


def item_reference_descriptions(lines: DataFrame) -> DataFrame:
    """Each stock code's most frequent description (ties to the smallest text)."""
    counts = (lines.where(F.col("Description").isNotNull())
              .groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy("StockCode").agg(
        F.min_by(F.col("Description"), F.struct(-F.col("_n"), F.col("Description")))
        .alias("reference"))


#: Text pairs that one task scores, about.
PAIRS_PER_TASK = 2_000


def _overlap_summary(pairs: DataFrame, prediction: str, target: str) -> DataFrame:
    """Scores summarised over all rows; rows with the same two texts share one computation."""
    texts = pairs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in (prediction, target)])
    distinct = materialize(texts.distinct())
    # Scoring takes long for its few bytes, so the pairs are dealt out by number and not by size.
    dealt = distinct.repartition(distinct.count() // PAIRS_PER_TASK + 1)
    scored = texts.join(materialize(ev.text_overlap_scores(dealt, prediction, target)), [prediction, target])
    long = scored.select(*ev.TEXT_SCORES).unpivot([], ev.TEXT_SCORES, "metric", "value")
    return ev.score_summary(materialize(long), "metric", "value",
                            metrics_bound=len(ev.TEXT_SCORES))


def text_overlap_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close machine-written item texts come to those written by hand.

    Every pair is scored (ROUGE-1, -2, -L, -Lsum, BLEU) and the scores are
    summarised per metric.  A missing text counts as empty.
    """
    return _overlap_summary(read_table(spark, tables_dir, "item_texts"), "generated", "reference")


def till_description_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How consistently till lines describe their item.

    Every line with a description is scored against its item's most frequent
    description, as ``text_overlap_scores`` does.
    """
    lines = read_table(spark, tables_dir, "retail_lines").where(
        F.col("Description").isNotNull())
    return _overlap_summary(lines.join(item_reference_descriptions(lines), "StockCode"),
                            "Description", "reference")


# --- the same results in DuckDB SQL ------------------------------------------

PROMOTION_SALES_ASSOCIATION_SQL = """
WITH records AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn_ FROM store_sales)
  WHERE rn_ = 1
),
c AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(COALESCE(onpromotion, false)) AS BIGINT) AS n_a,
         CAST(count_if(COALESCE(unit_sales > 10 AND NOT isnan(unit_sales), false)) AS BIGINT) AS n_b,
         CAST(count_if(COALESCE(onpromotion, false)
                       AND COALESCE(unit_sales > 10 AND NOT isnan(unit_sales), false)) AS BIGINT)
           AS n_ab
  FROM records
)
SELECT n, n_a, n_b, n_ab,
       CASE WHEN n = 0 OR n_a = 0 OR n_b = 0 THEN NULL
            WHEN n_ab = n AND n_a = n AND n_b = n THEN 1.0
            WHEN n_ab = 0 THEN -1.0
            ELSE greatest(-1.0, least(1.0, ln(n_ab * n / (n_a * n_b)) / -ln(n_ab / n))) END AS npmi,
       CASE WHEN n = 0 OR n_a = 0 OR n_b = 0 THEN NULL
            WHEN n_ab = n AND n_a = n AND n_b = n THEN 1.0
            ELSE greatest(-1.0, least(1.0, ln((n_ab + 0.5) * (n + 2.0) / ((n_a + 1.0) * (n_b + 1.0)))
                                           / -ln((n_ab + 0.5) / (n + 2.0)))) END AS npmi_smoothed
FROM c"""
