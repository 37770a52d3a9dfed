"""Canonical sales schema: cleaning-plan steps, alias mapping and validation.

Any raw sales table is turned into the ten canonical columns below.  Source
columns are matched by name after trimming and ignoring case, spaces and
punctuation; an explicit override wins, then the canonical name itself, then
the aliases in the order listed.  Each source column is used at most once.
Columns that match nothing are kept as extras, and no row is ever dropped.

A cleaning plan is an ordered list of steps (rename, cast, parse, fill,
drop, derive), each a plain dictionary so plans can be stored as JSON.  The
steps fold over a DataFrame into one projection; nothing runs until an
action.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.calendar import wall_time
from shelfcast.operators.records import nan_to_null


@dataclass(frozen=True)
class CanonicalColumn:
    name: str
    kind: str  # string, numeric, datetime, boolean
    required: bool
    aliases: tuple[str, ...] = ()


# The canonical sales columns, their kinds and the source names each accepts
# (in preference order), as the canonical schema defines them.
CANONICAL_COLUMNS: tuple[CanonicalColumn, ...] = (
    CanonicalColumn("event_id", "string", False,
                    ("transaction_id", "invoice", "invoiceno", "orderid", "sales_id",
                     "billno", "trx_no")),
    CanonicalColumn("item_id", "string", True,
                    ("stockcode", "productid", "sku", "itemcode", "materialno", "item_nbr")),
    CanonicalColumn("location_id", "string", False,
                    ("store", "store_nbr", "shop_id", "location", "branch")),
    CanonicalColumn("quantity", "numeric", True,
                    ("qty", "quantity", "units", "unitssold", "qty_sold", "amount",
                     "unit_sales")),
    CanonicalColumn("event_timestamp", "datetime", True,
                    ("invoicedate", "ordertime", "transactiondate", "timestamp", "datetime",
                     "salesdate", "date")),
    CanonicalColumn("unit_price", "numeric", False,
                    ("price", "unitprice", "sellingprice", "rate", "cost")),
    CanonicalColumn("total_value", "numeric", False, ()),
    CanonicalColumn("customer_id", "string", False,
                    ("customerid", "client", "buyerid", "accountno", "partycode")),
    CanonicalColumn("region", "string", False,
                    ("country", "region", "state", "zone", "market", "city")),
    CanonicalColumn("promotion_flag", "boolean", False,
                    ("onpromotion", "promo", "is_promo", "promotion")),
)
CANONICAL_BY_NAME = {c.name: c for c in CANONICAL_COLUMNS}

# Timestamp layouts tried in order when a text column is parsed.
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")


def normalize_name(name: str) -> str:
    """Lower case with white space and punctuation removed."""
    return re.sub(r"[^0-9a-z]", "", name.strip().lower())


# --- typed conversions -------------------------------------------------------

def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_datetime(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def to_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of an identifier; whole floating numbers lose their '.0'."""
    if is_floating(dtype):
        return (F.when(F.isnan(col), F.lit(None))
                .when(col == F.floor(col), F.floor(col).cast("string"))
                .otherwise(col.cast("string")))
    return col.cast("string")


def parse_timestamp(col: Column, dtype: T.DataType,
                    formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """Zone-less timestamp from a date, timestamp or text in one of ``formats``.

    Text matching no format (empty, 'N/A', impossible dates) becomes null.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return col.cast("timestamp_ntz")
    text = col.cast("string")
    return F.coalesce(*[wall_time(text, fmt) for fmt in formats])


def convert(col: Column, dtype: T.DataType, kind: str,
            formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """Convert a source column to a canonical kind."""
    if kind == "string":
        return to_text(col, dtype)
    if kind == "numeric":
        out = col.cast("double")
        return nan_to_null(out)
    if kind == "datetime":
        return parse_timestamp(col, dtype, formats)
    if kind == "boolean":
        return col.cast("boolean")
    raise ValueError(f"unknown kind {kind!r}")


# --- plan steps --------------------------------------------------------------

class PlanError(ValueError):
    """A plan step cannot run on the given table."""


@dataclass
class PlanStep:
    """One cleaning step.  ``kind`` is one of rename, cast, to_datetime,
    fillna, drop_columns, derive."""
    kind: str
    source_column: str | None = None
    target_column: str | None = None
    target_dtype: str | None = None
    fmt: str | None = None
    fill_value: str | None = None
    formula: str | None = None
    source_columns: list[str] = field(default_factory=list)
    allow_if_missing: bool = False

    @staticmethod
    def from_dict(d: Mapping) -> "PlanStep":
        return PlanStep(**dict(d))


def step_rename(df: DataFrame, source: str, target: str) -> DataFrame:
    """Rename a column; the name must exist (Spark would silently ignore it)."""
    _require(df, [source])
    return df.withColumnRenamed(source, target)


def step_cast(df: DataFrame, col: str, dtype: str, lenient: bool = False) -> DataFrame:
    """Convert a column to ``dtype``; ``lenient`` turns failures into null."""
    _require(df, [col])
    c = F.col(col).try_cast(dtype) if lenient else F.col(col).cast(dtype)
    return df.withColumn(col, c)


def step_to_datetime(df: DataFrame, col: str, fmt: str | None = None) -> DataFrame:
    """Parse a column to a zone-less timestamp; unparseable text becomes null."""
    _require(df, [col])
    dtype = df.schema[col].dataType
    formats = (fmt,) if fmt else DEFAULT_TIMESTAMP_FORMATS
    return df.withColumn(col, parse_timestamp(F.col(col), dtype, formats))


def step_fillna(df: DataFrame, col: str, value: str) -> DataFrame:
    """Fill nulls with ``value`` (given as text) converted to the column's type."""
    _require(df, [col])
    dtype = df.schema[col].dataType
    filler = F.lit(value).cast(dtype)
    base = nan_to_null(col) if is_floating(dtype) else F.col(col)
    return df.withColumn(col, F.coalesce(base, filler))


def step_drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns, keeping the rest."""
    _require(df, cols)
    return df.drop(*cols)


def step_derive(df: DataFrame, target: str, formula: str,
                sources: Sequence[str] = ()) -> DataFrame:
    """Add ``target`` computed by a Spark SQL expression over existing columns."""
    _require(df, sources)
    return df.withColumn(target, F.expr(formula))


def _require(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise PlanError(f"columns not found: {missing}")


def _inputs(step: PlanStep) -> list[str]:
    if step.kind == "drop_columns":
        return list(step.source_columns or ([step.source_column] if step.source_column else []))
    if step.kind == "derive":
        return list(step.source_columns)
    return [step.source_column] if step.source_column else []


def apply_plan(df: DataFrame, steps: Sequence[PlanStep | Mapping]) -> DataFrame:
    """Run the steps in order, each seeing the previous result.

    A step whose input column is absent is skipped when it is marked
    ``allow_if_missing`` and otherwise raises :class:`PlanError`.
    """
    out = df
    for raw in steps:
        step = raw if isinstance(raw, PlanStep) else PlanStep.from_dict(raw)
        if step.allow_if_missing and any(c not in out.columns for c in _inputs(step)):
            continue
        if step.kind == "rename":
            out = step_rename(out, step.source_column, step.target_column)
        elif step.kind == "cast":
            out = step_cast(out, step.source_column, step.target_dtype)
        elif step.kind == "to_datetime":
            out = step_to_datetime(out, step.source_column, step.fmt)
        elif step.kind == "fillna":
            out = step_fillna(out, step.source_column, step.fill_value)
        elif step.kind == "drop_columns":
            out = step_drop_columns(out, _inputs(step))
        elif step.kind == "derive":
            out = step_derive(out, step.target_column, step.formula, step.source_columns)
        else:
            raise PlanError(f"unknown step kind {step.kind!r}")
    return out


# --- canonical mapping -------------------------------------------------------

def match_columns(columns: Sequence[str], overrides: Mapping[str, str] | None = None
                  ) -> dict[str, str]:
    """Canonical name -> source column, by override, own name, then alias order."""
    by_norm: dict[str, str] = {}
    for c in columns:
        by_norm.setdefault(normalize_name(c), c)
    used: set[str] = set()
    mapping: dict[str, str] = {}
    for canon, source in (overrides or {}).items():
        if source not in columns:
            raise PlanError(f"override for {canon} names a missing column {source!r}")
        mapping[canon] = source
        used.add(source)
    for spec in CANONICAL_COLUMNS:
        if spec.name in mapping:
            continue
        for candidate in (spec.name, *spec.aliases):
            source = by_norm.get(normalize_name(candidate))
            if source is not None and source not in used:
                mapping[spec.name] = source
                used.add(source)
                break
    return mapping


def derive_event_id(df: DataFrame, parts: Sequence[Column], sep: str = "_") -> Column:
    """Identifier joining key parts with ``sep``; a null part is written as ''."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def derive_total_value(quantity: Column, unit_price: Column) -> Column:
    """``quantity * unit_price``."""
    return quantity * unit_price


def canonicalize(df: DataFrame, overrides: Mapping[str, str] | None = None,
                 timestamp_formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> DataFrame:
    """Map a raw sales table onto the canonical columns in one projection.

    Canonical columns come first in schema order, then the unmatched
    source columns in their original order.  ``event_id`` is derived from
    location, item and day when the table has no identifier column, and
    ``total_value`` from quantity and price when both exist.
    """
    mapping = match_columns(df.columns, overrides)
    schema = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, Column] = {}
    for spec in CANONICAL_COLUMNS:
        source = mapping.get(spec.name)
        if source is None:
            continue
        out[spec.name] = convert(F.col(source), schema[source], spec.kind, timestamp_formats)
    if "event_id" not in out and {"item_id", "event_timestamp"} <= out.keys():
        parts = [out.get("location_id", F.lit(None)), out["item_id"],
                 F.date_format(out["event_timestamp"], "yyyy-MM-dd")]
        out["event_id"] = derive_event_id(df, parts)
    if "total_value" not in out and {"quantity", "unit_price"} <= out.keys():
        out["total_value"] = derive_total_value(out["quantity"], out["unit_price"])
    ordered = [out[s.name].alias(s.name) for s in CANONICAL_COLUMNS if s.name in out]
    extras = [F.col(c) for c in df.columns if c not in set(mapping.values())]
    return df.select(*ordered, *extras)


# --- validation --------------------------------------------------------------

def _type_ok(kind: str, dtype: T.DataType) -> bool:
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "numeric":
        return is_numeric(dtype)
    if kind == "datetime":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if kind == "boolean":
        return isinstance(dtype, T.BooleanType)
    return False


def schema_errors(df: DataFrame) -> list[str]:
    """Missing required columns and present columns of the wrong type."""
    errors = []
    schema = {f.name: f.dataType for f in df.schema.fields}
    for spec in CANONICAL_COLUMNS:
        if spec.name not in schema:
            if spec.required:
                errors.append(f"missing:{spec.name}")
        elif not _type_ok(spec.kind, schema[spec.name]):
            errors.append(f"type:{spec.name}")
    return errors


def validate_canonical(df: DataFrame, source: str) -> DataFrame:
    """One findings row: errors, warnings, negative-price count and a pass flag.

    Schema errors are known from the plan; the data checks (emptiness and
    negative prices) are one global aggregation with partial sums per task.
    """
    static = schema_errors(df)
    if "unit_price" in df.columns and is_numeric(df.schema["unit_price"].dataType):
        negative = F.count_if(F.col("unit_price") < 0)
    else:
        negative = F.lit(0)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), negative.cast("long").alias("_neg"))
    errors = F.array_sort(F.concat(
        F.when(F.col("_rows") == 0, F.array(F.lit("empty"))).otherwise(
            F.array().cast("array<string>")),
        F.array(*[F.lit(e) for e in static]).cast("array<string>")))
    warnings = F.when(F.col("_neg") > 0, F.array(F.lit("negative:unit_price"))).otherwise(
        F.array().cast("array<string>"))
    return counts.select(
        F.lit(source).alias("source"),
        (F.size(errors) == 0).alias("passed"),
        errors.alias("errors"),
        warnings.alias("warnings"),
        F.col("_neg").alias("negative_price_rows"))
