"""Table scans and sinks.

Scans are lazy: column pruning and filters written later reach the Parquet
reader through Catalyst.  Sinks replace a whole table (overwrite) or add to it
(append); none of them collects data on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding white space from every column name."""
    stripped = [c.strip() for c in df.columns]
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table (file or folder) with trimmed column names."""
    return strip_column_names(spark.read.parquet(path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             dates: Iterable[str] = ()) -> DataFrame:
    """Scan headed CSV.

    With a schema the types are exact; without one they are inferred, which
    costs an extra pass and should stay out of production jobs.  ``dates``
    names string columns to parse as dates (ISO text).
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = strip_column_names(reader.csv(path))
    for name in dates:
        df = df.withColumn(name, F.to_date(F.col(name)))
    return df


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``; no index column is ever added."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a headed CSV folder; null is written as an empty field."""
    (df.write.mode("overwrite").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def publish(spark: SparkSession, df: DataFrame, path: str,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the new version of a table and return the written table.

    Reading the table back cuts the lineage, so callers chain further work on
    the stored rows rather than recomputing the plan.
    """
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def write_splits(df: DataFrame, path: str, keys: Sequence[str],
                 split_col: str = "split") -> None:
    """Store one dataset per series and split, as Hive-style sub-folders.

    A reader filtering on the keys and split touches only the matching
    folders (partition pruning).  Rows are clustered by the partition columns
    first so every task writes few files.
    """
    cols = [*keys, split_col]
    (df.repartition(*cols).write.mode("overwrite").partitionBy(*cols).parquet(path))


def read_splits(spark: SparkSession, path: str, keys: Sequence[str],
                split_col: str = "split") -> DataFrame:
    """Read back what :func:`write_splits` stored, with key columns as text."""
    cols = [*keys, split_col]
    probe = spark.read.parquet(path).schema
    # Partition values are text in the folder names; declaring them as
    # strings stops type inference from turning "007" into 7.
    schema = StructType([
        StructField(f.name, StringType(), True) if f.name in cols else f
        for f in probe.fields
    ])
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def json_records(df: DataFrame, col: str = "record") -> DataFrame:
    """One JSON object per row, with the row's column names as keys."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(col))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` as they appear.

    The table may be one Parquet file or a folder of them; a glob path lets
    the file source accept either.  The schema is taken from the current
    files, as a stream requires one up front.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return strip_column_names(reader.parquet(path + "*"))
