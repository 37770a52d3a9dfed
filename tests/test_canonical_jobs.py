"""Profiling, canonical mapping, validation, cleaning plans and downcasting."""

import datetime as dt
import math

import pandas as pd
import pytest

from shelfcast.operators.canonical import (
    PlanError,
    apply_plan,
    canonicalize,
    match_columns,
    validate_canonical,
)
from shelfcast.operators.profile import distinct_counts, downcast_plan, profile_columns
from shelfcast.plans import canonical_jobs as cj
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (cj.canonicalize_retail_lines, cj.CANONICALIZE_RETAIL_LINES_SQL),
    (cj.canonicalize_store_sales, cj.CANONICALIZE_STORE_SALES_SQL),
    (cj.validate_canonical_sales, cj.VALIDATE_CANONICAL_SALES_SQL),
    (cj.apply_cleaning_plan, cj.APPLY_CLEANING_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql))


def _pandas_profile(pdf: pd.DataFrame, dtypes: dict) -> dict:
    out = {}
    for pos, name in enumerate(pdf.columns):
        s = pdf[name]
        missing = s.isna()
        present = s[~missing]
        distinct = sorted(set(present.tolist()))
        out[name.strip()] = (pos, int(missing.sum()), len(distinct), distinct[:3])
    return out


@pytest.mark.parametrize("table", ["retail_lines", "store_sales"])
def test_profile_matches_brute_force(spark, odd_dir, table):
    df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    got = {r.column_name: r for r in profile_columns(df).collect()}
    pdf = df.toPandas()
    want = _pandas_profile(pdf, dict(df.dtypes))
    assert set(got) == set(want)
    n = len(pdf)
    for name, (pos, missing, unique, smallest) in want.items():
        row = got[name]
        assert row.position == pos and row.row_count == n
        assert row.column_count == len(pdf.columns)
        assert row.missing_values == missing, name
        assert math.isclose(row.missing_fraction, missing / n)
        assert row.unique_values == unique, name
        assert len(row.sample_values) == len(smallest)
        if row.dtype == "bigint":
            assert row.sample_values == [str(int(v)) for v in smallest], name
        if row.dtype == "string":
            assert row.sample_values == [str(v) for v in smallest], name
    assert got["date" if table == "store_sales" else "Quantity"].semantic_type in (
        "datetime", "numeric")


def test_profile_types_and_samples(spark):
    df = spark.createDataFrame(
        [(1.5, "b", True, dt.date(2024, 1, 2)), (float("nan"), "a", None, None),
         (None, "a", False, dt.date(2024, 1, 1)), (0.5, " c", True, dt.date(2024, 1, 3))],
        "x double, s string, flag boolean, d date")
    rows = {r.column_name: r for r in profile_columns(df).collect()}
    assert rows["x"].missing_values == 2 and rows["x"].unique_values == 2
    assert rows["x"].sample_values == ["0.5", "1.5"]
    assert rows["s"].sample_values == [" c", "a", "b"]
    assert rows["flag"].semantic_type == "boolean" and rows["flag"].sample_values == [
        "false", "true"]
    assert rows["d"].semantic_type == "datetime"
    assert rows["d"].sample_values == ["2024-01-01", "2024-01-02", "2024-01-03"]


def test_downcast_small_cases(spark):
    df = spark.createDataFrame([(127, 128, 0.1, 1234567.89), (0, 0, None, float("nan"))],
                               "a bigint, b bigint, f double, g double")
    got = {r.column_name: r.target_type for r in downcast_plan(df, "t").collect()}
    assert got == {"a": "tinyint", "b": "smallint", "f": "float", "g": "double"}


def test_downcast_job_writes_and_reports(spark, sf_small):
    rows = {(r.table_name, r.column_name): r for r in
            cj.downcast_numeric_columns(spark, sf_small).collect()}
    assert set(rows) == {("store_sales", c) for c in ("id", "store_nbr", "item_nbr",
                                                      "unit_sales")} | {
        ("retail_lines", c) for c in ("Quantity", "Price", "CustomerID")}
    assert rows[("store_sales", "store_nbr")].target_type == "tinyint"


def test_match_columns_prefers_override_then_name_then_alias():
    cols = ["Qty", " Quantity ", "Store-Nbr", "sku"]
    m = match_columns(cols)
    assert m["quantity"] == " Quantity " and m["location_id"] == "Store-Nbr"
    assert m["item_id"] == "sku"
    assert match_columns(cols, {"quantity": "Qty"})["quantity"] == "Qty"


def test_customer_id_whole_number_text(spark):
    df = spark.createDataFrame([("1", "X", 1, "2016-01-01 10:00:00", 1.0, 13085.0, "UK")],
                               "Invoice string, StockCode string, Quantity bigint, "
                               "InvoiceDate string, Price double, `Customer ID` double, "
                               "Country string")
    row = canonicalize(df).collect()[0]
    assert row.customer_id == "13085"


def test_validation_findings(spark):
    df = spark.createDataFrame([("1", 0.0), ("2", -1.0)], "quantity string, unit_price double")
    row = validate_canonical(df.withColumn("event_timestamp",
                                           df.quantity.cast("timestamp_ntz")), "t").collect()[0]
    assert row.errors == ["missing:item_id", "type:quantity"]
    assert row.warnings == ["negative:unit_price"] and row.negative_price_rows == 1
    assert row.passed is False
    empty = spark.createDataFrame([], "item_id string, quantity double, event_timestamp timestamp_ntz")
    row = validate_canonical(empty, "e").collect()[0]
    assert row.errors == ["empty"] and row.passed is False


def test_plan_step_on_missing_column_fails(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(PlanError):
        apply_plan(df, [{"kind": "rename", "source_column": "b", "target_column": "c"}])
    out = apply_plan(df, [{"kind": "rename", "source_column": "b", "target_column": "c",
                           "allow_if_missing": True}])
    assert out.columns == ["a"]


def test_distinct_values_are_counted_column_by_column(spark):
    rows = [(None, float("nan"), "a"), (1, 0.0, "a"), (1, -0.0, None), (2, 1.5, "b"), (3, float("nan"), "")]
    counts = distinct_counts(spark.createDataFrame(rows, "`a.b` int, c double, d string"))
    assert dict(map(tuple, counts.collect())) == {"u0": 3, "u1": 2, "u2": 3}
    # An expanded row has a place for every column, which multiplies a task's memory.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
