"""Running totals and consecutive numbering over one global order.

A window without ``partitionBy`` moves every row into one task.  Here the
rows are range-partitioned on the order columns (Spark samples the
boundaries) and written to the checkpoint folder, so that all later steps see
the same partitions; a window per range partition adds the running sums inside,
and the partition totals (one row per partition, a bound set by the
partition count) are prefix-summed into offsets that are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpoint


def running_totals(df: DataFrame, order: Sequence[Column | str], value_cols: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Add ``_row`` (1-based position) and ``<col>_cum`` (inclusive running sums).

    ``order`` must be a total order (add a unique column to break ties) for
    positions to be reproducible.  Value columns must be numeric; nulls add 0.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = checkpoint(df.repartitionByRange(n_parts, *order_cols)
                         .withColumn("_pid", F.spark_partition_id().cast("long")))
    # Running sums inside each range partition: one window partition per
    # range, so no task holds more than its own range.
    within = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_row", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order_cols)).cast("long"))
    for c in value_cols:
        local = local.withColumn(f"{c}_cum", F.sum(F.coalesce(F.col(c), F.lit(0))).over(within))
    totals = local.groupBy("_pid").agg(
        F.max("_row").alias("_rows"), *[F.max(f"{c}_cum").alias(f"_{c}_tot") for c in value_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        *[F.coalesce(F.sum(f"_{c}_tot").over(before), F.lit(0)).alias(f"_{c}_off")
          for c in value_cols])
    # One offset row per partition: a bound fixed by the partition count.
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn("_row", F.col("_row") + F.col("_row_off"))
    for c in value_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"{c}_cum") + F.col(f"_{c}_off"))
    return out.drop("_pid", "_row_off", *[f"_{c}_off" for c in value_cols])
