"""Column profiles and numeric downcasting of raw tables.

Profiling needs, per column, missing and exact distinct counts and the three
smallest distinct values.  One global aggregation gives the missing counts and
each column's minimum, and two more give the next-smallest values above the
previous ones.  Each of these is a scan with a one-row partial aggregate per
task.  Distinct values are counted column by column in one job: counted
together, every value would carry a place for each other column, and a task
would hold many times the memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.canonical import is_datetime, is_floating, is_numeric

PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("missing_values", T.LongType()),
    T.StructField("missing_fraction", T.DoubleType()),
    T.StructField("unique_values", T.LongType()),
    T.StructField("sample_values", T.ArrayType(T.StringType())),
    T.StructField("semantic_type", T.StringType()),
])


def semantic_type(dtype: T.DataType) -> str:
    """numeric, datetime, boolean or categorical."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if is_numeric(dtype):
        return "numeric"
    if is_datetime(dtype):
        return "datetime"
    return "categorical"


def _present(c: Column, dtype: T.DataType) -> Column:
    """True where the value is neither null nor (for floating columns) NaN."""
    ok = c.isNotNull()
    return ok & ~F.isnan(c) if is_floating(dtype) else ok


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct present values of every column, one row each: ``u`` and its position, count."""
    return reduce(DataFrame.unionAll, [
        df.agg(F.count_distinct(F.when(_present(F.col(f"`{f.name}`"), f.dataType), F.col(f"`{f.name}`"))).alias("n"))
        .select(F.lit(f"u{i}").alias("column"), "n") for i, f in enumerate(df.schema.fields)])


def profile_columns(df: DataFrame, samples: int = 3) -> DataFrame:
    """One row per column: type, size, missing share, distinct count, samples.

    Samples are the smallest distinct present values in the column's own
    order, rendered as text.
    """
    spark: SparkSession = df.sparkSession
    fields = df.schema.fields
    cols = [(i, f.name, f.dataType, F.col(f"`{f.name}`")) for i, f in enumerate(fields)]
    first = [F.count(F.lit(1)).alias("_rows")]
    for i, _, dtype, c in cols:
        present = _present(c, dtype)
        smallest = F.min(F.when(present, c))
        first += [F.count_if(~present).alias(f"m{i}"),
                  smallest.alias(f"s{i}_0"), smallest.cast("string").alias(f"t{i}_0")]
    stats = df.agg(*first).collect()[0].asDict()
    stats.update(distinct_counts(df).collect())
    for k in range(1, samples):
        nxt = []
        for i, _, dtype, c in cols:
            prev = stats.get(f"s{i}_{k - 1}")
            if prev is None:
                continue
            smallest = F.min(F.when(_present(c, dtype) & (c > F.lit(prev).cast(dtype)), c))
            nxt += [smallest.alias(f"s{i}_{k}"), smallest.cast("string").alias(f"t{i}_{k}")]
        if not nxt:
            break
        stats.update(df.agg(*nxt).collect()[0].asDict())
    rows_total = stats["_rows"]
    out = []
    for i, name, dtype, _ in cols:
        # Sample text comes from Spark's own cast, so dates, timestamps and
        # floating numbers read exactly as Spark renders them.
        sample = [stats.get(f"t{i}_{k}") for k in range(samples)]
        sample = [v for v in sample if v is not None]
        missing = stats[f"m{i}"]
        out.append((name.strip(), i, dtype.simpleString(), rows_total, len(cols), missing,
                    (missing / rows_total) if rows_total else 0.0, stats[f"u{i}"],
                    sample, semantic_type(dtype)))
    return spark.createDataFrame(out, PROFILE_SCHEMA)


INTEGER_TYPES = [("tinyint", -(1 << 7), (1 << 7) - 1), ("smallint", -(1 << 15), (1 << 15) - 1),
                 ("int", -(1 << 31), (1 << 31) - 1), ("bigint", -(1 << 63), (1 << 63) - 1)]


def downcast_plan(df: DataFrame, table_name: str) -> DataFrame:
    """The narrowest lossless type of every numeric column, with its extremes.

    Integers take the first of tinyint, smallint, int, bigint holding their
    range.  Floating columns become float when every value survives a round
    trip through 32 bits within 1e-5 relative and 5e-4 absolute error.
    Nulls and NaN are ignored; a column without values keeps its type.
    """
    spark = df.sparkSession
    numeric = [f for f in df.schema.fields if is_numeric(f.dataType)
               and not isinstance(f.dataType, T.DecimalType)]
    aggs = []
    for i, f in enumerate(numeric):
        c = F.col(f"`{f.name}`")
        present = _present(c, f.dataType)
        v = F.when(present, c)
        aggs += [F.min(v).cast("double").alias(f"lo{i}"), F.max(v).cast("double").alias(f"hi{i}"),
                 F.min(v).alias(f"rlo{i}"), F.max(v).alias(f"rhi{i}"), F.count(v).alias(f"n{i}")]
        if is_floating(f.dataType):
            d = c.cast("double")
            err = F.abs(d.cast("float").cast("double") - d)
            lossy = present & ~((err <= F.abs(d) * 1e-5) & (err <= 5e-4))
            aggs.append(F.count_if(lossy).alias(f"x{i}"))
    stats = df.agg(*aggs).collect()[0].asDict() if aggs else {}
    rows = []
    for i, f in enumerate(numeric):
        source = f.dataType.simpleString()
        lo, hi, n = stats[f"lo{i}"], stats[f"hi{i}"], stats[f"n{i}"]
        target = source
        if n:
            if is_floating(f.dataType):
                target = "double" if stats[f"x{i}"] else "float"
            else:
                rlo, rhi = stats[f"rlo{i}"], stats[f"rhi{i}"]
                target = next(name for name, a, b in INTEGER_TYPES if a <= rlo and rhi <= b)
        rows.append((table_name, f.name, source, target, lo, hi))
    schema = ("table_name string, column_name string, source_type string, "
              "target_type string, min_value double, max_value double")
    return spark.createDataFrame(rows, schema)


def apply_downcast(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast each column to the target type chosen by :func:`downcast_plan`."""
    targets = {r.column_name: r.target_type for r in plan.collect()}
    return df.select(*[F.col(f"`{c}`").cast(targets[c]).alias(c) if c in targets
                       else F.col(f"`{c}`") for c in df.columns])
