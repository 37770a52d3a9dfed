"""Session setup and the shared folders a job writes to.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs cut long
lineages there.  Published tables go under ``spark.shelfcast.warehouse`` when
it is set, else under Spark's own ``spark.sql.warehouse.dir``.  Only a session
built here for local use (tests, benchmarks) ever picks its own folders, and
only when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.shelfcast.warehouse"

# Settings every session of this library wants: UTC wall time so that
# zone-less timestamps never shift, adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of lineages no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams de-duplicate record ids without a watermark, so their state
    # grows with the feed; RocksDB keeps it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shelfcast", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing a private one only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfcast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it with a cut lineage.

    The rows are persisted first: a reliable checkpoint writes in a second
    job, which would otherwise compute the whole plan again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which published tables live."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfcast"


def table_path(spark: SparkSession, name: str) -> str:
    """Path of a published table."""
    return f"{warehouse_root(spark)}/{name}"


def state_path(spark: SparkSession, name: str) -> str:
    """Path for stream checkpoints and other job state, inside the warehouse."""
    return f"{warehouse_root(spark)}/_state/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run Python per group (model fits, scoring, text scores) need
    the package on the executors.  It is zipped once per application and
    added with ``addPyFile``, which Spark distributes to every node.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfcast-py-"), "shelfcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
