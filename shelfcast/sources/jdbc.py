"""Bulk reads and writes of relational tables over JDBC.

Reads are split into parallel range queries on a numeric or date column, so
a large table is fetched by many tasks at once instead of one connection.
Writes go in batches from every task.  The database itself is the cluster's
own; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into ranges.

    The range bounds come from one ``min``/``max`` query pushed to the
    database.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(url, table, properties=props)
              .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
              .first())
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"], numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` in batches from every task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
