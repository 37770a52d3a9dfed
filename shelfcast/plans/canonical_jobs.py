"""Jobs that profile raw sales tables, map them to the canonical schema,
validate and publish them, run a cleaning plan, and narrow numeric types.

Two raw layouts are supported out of the box: the store sales feed and the
retail till export.  Column names are trimmed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.canonical import PlanStep, apply_plan, canonicalize, validate_canonical
from shelfcast.operators.profile import apply_downcast, downcast_plan, profile_columns
from shelfcast.session import table_path
from shelfcast.sources.tables import publish, read_table, write_parquet


class ValidationFailed(RuntimeError):
    """A canonical table broke the canonical schema; nothing was published."""


def profile_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the raw till export."""
    return profile_columns(read_table(spark, tables_dir, "retail_lines"))


def profile_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the raw store sales feed."""
    return profile_columns(read_table(spark, tables_dir, "store_sales"))


def canonical_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till export in canonical form (not yet validated or published)."""
    return canonicalize(read_table(spark, tables_dir, "retail_lines"))


def canonical_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store sales feed in canonical form (not yet validated or published)."""
    return canonicalize(read_table(spark, tables_dir, "store_sales"))


def validate_and_publish(spark: SparkSession, canonical: DataFrame, source: str,
                         name: str) -> DataFrame:
    """Validate a canonical table and publish it only when there is no error."""
    findings = validate_canonical(canonical, source).collect()[0]
    if not findings.passed:
        raise ValidationFailed(f"{source}: {list(findings.errors)}")
    return publish(spark, canonical, table_path(spark, name))


def canonicalize_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map, validate and publish the till export as a canonical sales table."""
    return validate_and_publish(spark, canonical_retail_lines(spark, tables_dir),
                                "retail_lines", "canonical_retail_lines")


def canonicalize_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map, validate and publish the store sales feed as a canonical sales table."""
    return validate_and_publish(spark, canonical_store_sales(spark, tables_dir),
                                "store_sales", "canonical_store_sales")


def validate_canonical_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema findings for both canonical tables, one row per source."""
    retail = validate_canonical(canonical_retail_lines(spark, tables_dir), "retail_lines")
    store = validate_canonical(canonical_store_sales(spark, tables_dir), "store_sales")
    return retail.unionByName(store)


# A fixed cleaning plan for the till export: rename, cast, parse, fill, drop,
# derive, and a rename that is skipped because its column is optional.
RETAIL_CLEANING_PLAN = [
    {"kind": "rename", "source_column": "CustomerID", "target_column": "customer_id"},
    {"kind": "cast", "source_column": "Quantity", "target_dtype": "double"},
    {"kind": "to_datetime", "source_column": "InvoiceDate", "fmt": "yyyy-MM-dd HH:mm:ss"},
    {"kind": "fillna", "source_column": "customer_id", "fill_value": "-1"},
    {"kind": "drop_columns", "source_columns": ["Description"]},
    {"kind": "derive", "target_column": "total_value", "formula": "Quantity * Price",
     "source_columns": ["Quantity", "Price"]},
    {"kind": "rename", "source_column": "StoreId", "target_column": "location_id",
     "allow_if_missing": True},
]


def apply_cleaning_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fixed cleaning plan over the raw till export."""
    steps = [PlanStep.from_dict(s) for s in RETAIL_CLEANING_PLAN]
    return apply_plan(read_table(spark, tables_dir, "retail_lines"), steps)


def downcast_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest lossless types for both raw sales tables; writes the narrowed tables."""
    plans = []
    for name in ("store_sales", "retail_lines"):
        raw = read_table(spark, tables_dir, name)
        plan = downcast_plan(raw, name)
        write_parquet(apply_downcast(raw, plan), table_path(spark, f"{name}_narrowed"))
        plans.append(plan)
    return plans[0].unionByName(plans[1])


# --- the same results in DuckDB SQL ------------------------------------------

CANONICALIZE_RETAIL_LINES_SQL = """
SELECT Invoice AS event_id, StockCode AS item_id, CAST(Quantity AS DOUBLE) AS quantity,
       COALESCE(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS event_timestamp,
       CASE WHEN isnan(Price) THEN NULL ELSE Price END AS unit_price,
       CAST(Quantity AS DOUBLE) * CASE WHEN isnan(Price) THEN NULL ELSE Price END AS total_value,
       CAST(CAST(CustomerID AS BIGINT) AS VARCHAR) AS customer_id,
       Country AS region, Description
FROM retail_lines"""

CANONICALIZE_STORE_SALES_SQL = """
SELECT concat_ws('_', COALESCE(CAST(store_nbr AS VARCHAR), ''),
                 COALESCE(CAST(item_nbr AS VARCHAR), ''), strftime(date, '%Y-%m-%d')) AS event_id,
       CAST(item_nbr AS VARCHAR) AS item_id, CAST(store_nbr AS VARCHAR) AS location_id,
       CASE WHEN isnan(unit_sales) THEN NULL ELSE unit_sales END AS quantity,
       CAST(date AS TIMESTAMP) AS event_timestamp, onpromotion AS promotion_flag,
       id, loaded_at
FROM store_sales"""

VALIDATE_CANONICAL_SALES_SQL = """
SELECT 'retail_lines' AS source, count(*) > 0 AS passed,
       CASE WHEN count(*) = 0 THEN ['empty'] ELSE CAST([] AS VARCHAR[]) END AS errors,
       CASE WHEN count_if(Price < 0) > 0 THEN ['negative:unit_price']
            ELSE CAST([] AS VARCHAR[]) END AS warnings,
       CAST(count_if(Price < 0) AS BIGINT) AS negative_price_rows
FROM retail_lines
UNION ALL
SELECT 'store_sales', count(*) > 0,
       CASE WHEN count(*) = 0 THEN ['empty'] ELSE CAST([] AS VARCHAR[]) END,
       CAST([] AS VARCHAR[]), CAST(0 AS BIGINT)
FROM store_sales"""

APPLY_CLEANING_PLAN_SQL = """
SELECT Invoice, StockCode, CAST(Quantity AS DOUBLE) AS Quantity,
       try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS InvoiceDate, Price,
       COALESCE(CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END, -1.0) AS customer_id,
       Country, CAST(Quantity AS DOUBLE) * Price AS total_value
FROM retail_lines"""
