"""Enrichment and assembly jobs agree with their DuckDB statements."""

import pytest

from shelfcast.plans import assembly
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (assembly.join_item_store_dimensions, assembly.JOIN_ITEM_STORE_DIMENSIONS_SQL, False),
    (assembly.join_store_traffic, assembly.JOIN_STORE_TRAFFIC_SQL, False),
    (assembly.forward_fill_oil_price, assembly.FORWARD_FILL_OIL_PRICE_SQL, True),
    (assembly.collapse_holidays, assembly.COLLAPSE_HOLIDAYS_SQL, False),
    (assembly.flag_holidays, assembly.FLAG_HOLIDAYS_SQL, False),
    (assembly.assemble_sales_dataset, assembly.ASSEMBLE_SALES_DATASET_SQL, False),
    (assembly.assembled_sample_csv_export, assembly.ASSEMBLE_SALES_DATASET_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql), ordered)


def test_forward_fill_uses_only_sales_dates(spark):
    from pyspark.sql import functions as F
    from shelfcast.operators.joins import forward_fill_prices
    dates = spark.createDataFrame([(d,) for d in (1, 2, 4)], "d int").select(
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("d") - 1).alias("date"))
    prices = spark.createDataFrame([(2, 50.0), (3, 60.0)], "d int, dcoilwtico double").select(
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("d") - 1).alias("date"),
        "dcoilwtico")
    got = [r.dcoilwtico for r in forward_fill_prices(dates, prices).orderBy("date").collect()]
    assert got == [None, 50.0, 50.0]
