"""Sinks: per-store splits are separately readable, bad canonical tables are not published."""

import os

import pytest
from pyspark.sql import functions as F
from shelfcast.plans.forecasting import write_store_splits
from shelfcast.session import table_path


def test_one_store_split_is_read_alone(spark, sf_small):
    rows = write_store_splits(spark, sf_small)
    path = table_path(spark, "store_splits")
    one = spark.read.parquet(path).where((F.col("location_id") == 1) & (F.col("split") == "test"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(location_id" in plan
    want = rows.where((F.col("location_id") == "1") & (F.col("split") == "test")).count()
    assert one.count() == want > 0
    folders = os.listdir(path.replace("file:", ""))
    assert sum(name.startswith("location_id=") for name in folders) == rows.select(
        "location_id").distinct().count()
