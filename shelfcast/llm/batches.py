"""Run a Python function over documents, batch by batch, inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.session import ensure_checkpoint_dir, ship_package

#: Text held at once by one Python worker, in bytes; a longer document goes alone.
BATCH_BYTES = 16_000_000


def slices(batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, limit: int = BATCH_BYTES) -> DataFrame:
    """Apply ``function`` to slices of ``frame`` of about ``limit`` bytes; it returns the columns of ``schema`` by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(frame.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit):
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [columns[field.name] if isinstance(columns[field.name], pa.Array)
                 else pa.array(columns[field.name], field.type) for field in target], schema=target)

    return frame.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and return the table read back.

    Later steps start from the files, so neither a second use nor a lost
    executor repeats the work, and Spark knows the table's size when it joins.
    """
    path = f"{ensure_checkpoint_dir(frame.sparkSession)}/{uuid.uuid4()}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
