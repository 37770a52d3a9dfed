"""Physical plans: filters reach the scan, scans read only what they need,
relational jobs run without Python, and de-duplication shuffles on the id."""

from shelfcast.plans import assembly, features, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_filters_reach_the_scan(spark, sf_small):
    plan = _plan(assembly.assemble_sample(spark, sf_small).select(*assembly.SAMPLE_COLUMNS))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2017-01-01)" in plan
    assert "In(store" in plan


def test_feature_scan_is_pruned_and_python_free(spark, sf_small):
    df = features.store_forecast_features_from(features.load_records(spark, sf_small))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,date:date,store_nbr:bigint,unit_sales:double>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "hashpartitioning(id#" in plan


def test_reports_are_python_free(spark, sf_small):
    for job in (reports.total_store_sales, reports.weekday_store_sales,
                reports.daily_sales_and_items, reports.store_item_counts):
        plan = _plan(job(spark, sf_small))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_oil_fill_uses_prices_before_the_sample_window(spark, sf_small):
    from pyspark.sql import functions as F
    sample = assembly.assemble_sample(spark, sf_small)
    first_day = sample.agg(F.min("date")).first()[0]
    filled = sample.where(F.col("date") == first_day).select("dcoilwtico").first()[0]
    assert filled is not None
