"""Whiten embeddings along their strongest directions.

The directions are found by Chebyshev-filtered subspace iteration.  A block of
vectors is multiplied by the covariance again and again, each time in one pass
over the distributed rows; a polynomial recurrence between the passes damps
the weak end of the spectrum.  QR and a Rayleigh-Ritz step follow, until the
residuals show that the wanted directions are eigenvectors.  The covariance
matrix itself is never formed, so wide vectors cost no more than the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import slices, stored
from shelfcast.session import ship_package

#: Entries are whole steps of 1/64 above this offset, so that their sums are exact.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries (in steps) are taken for damaged ones; the bound keeps sums over 2^31 vectors exact.
LARGEST_STEPS = float(1 << 31)
#: Degree of the filter polynomial, and vectors in the block for each component wanted.
DEGREE, BLOCK = 12, 3
#: Residual, relative to the largest eigenvalue, that certifies a component, and filters tried at most.
CERTIFIED, FILTERS = 1e-14, 200
#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-11


def whole_steps(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null, empty or has null or non-finite entries."""
    sound = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) * STEPS < LARGEST_STEPS))
    return F.when((F.size(vector) > 0) & sound, F.transform(
        vector, lambda entry: F.floor(entry.cast("double") * STEPS) + OFFSET))


def _centred(column: pa.Array, count: int, sums: np.ndarray) -> np.ndarray:
    """The column's vectors less the mean; rounded only once, since the offset cancels exactly."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return (rows * count - sums) / count


class FitList:
    """Distinct vectors in a stored table, centred on the fly with their exact sums."""

    def __init__(self, rows: DataFrame, width: int):
        self.rows, self.width = rows, width
        sums = rows.agg(F.count("*"), *[F.sum(F.col("x")[k]) for k in range(width)]).first()
        self.count, self.sums = sums[0], np.array(sums[1:], np.int64)

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, in one pass over the rows.

        Each task sums its own rows; Spark adds up the tasks' sums, so that
        the driver gets one matrix of the block's size.
        """
        count, sums = self.count, self.sums

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in slices(batches):
                rows = _centred(batch.column(0), count, sums)
                total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "part": total.ravel()})

        cells = self.rows.mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part")).toPandas()
        return cells.sort_values("cell").iloc[:, 1].to_numpy().reshape(block.shape) / self.count

    def total_variance(self) -> float:
        """Sum of the variances of all entries."""
        centred = F.zip_with("x", F.lit(self.sums.tolist()), lambda own, total: (own * self.count - total) / self.count)
        squares = F.aggregate(centred, F.lit(0.0), lambda total, own: total + own * own)
        return self.rows.agg(F.sum(squares)).first()[0] / self.count


def leading_components(fit: FitList, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the covariance, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there may be fewer than ``wanted``.
    """
    size = min(fit.width, BLOCK * wanted)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((fit.width, size)))[0]
    last = np.inf
    for _ in range(FILTERS):
        product = fit.covariance_times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        real = int(np.sum(values[:wanted] > max(values[0], 0) * NO_VARIANCE))
        if not real:
            return values[:0], block[:, :0]
        worst = np.linalg.norm(product - block * values, axis=0)[:real].max() / values[0]
        # Rounding may keep the residual just above the mark; then it no longer falls.
        if worst < CERTIFIED or worst < 100 * CERTIFIED and worst > last / 2:
            return values[:real], block[:, :real]
        last = worst
        # The unwanted spectrum lies between 0 and the weakest direction of the block.
        centre = max(values[-1], values[0] * NO_VARIANCE) / 2
        before, now = block, product / centre - block
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (fit.covariance_times(now) / centre - now) - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no certified components after {FILTERS} filters: residual {worst:.1e}")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project embeddings on their strongest directions, scaled to unit variance.

    Takes ``vec_id`` and ``embedding`` (array of numbers); other columns are
    ignored.  Rows without an embedding, with an empty one or with null or
    non-finite entries are dropped, and so are those whose length differs from
    the most frequent one.  Directions come from the distinct vectors, each
    counted once.

    Returns one row per vector and component (numbered from 1, the strongest
    first): ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation``
    (squared distance to the mean, times n squared, in steps, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the whitened vectors'
    covariance and the identity).  Repeated rows come back repeated.  Fewer
    directions with any variance give fewer components; no usable vectors, or
    equal ones only, give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = stored(vectors.select("vec_id", whole_steps(F.col("embedding")).alias("x")).filter("x is not null"))
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not lengths:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("x") == lengths[0])
    fit = FitList(stored(usable.select("x").distinct()), lengths[0])
    values, directions = leading_components(fit, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ fit.covariance_times(scaled) - np.eye(len(values))).max())
    explained = (values / fit.total_variance()).tolist()
    count, sums = fit.count, fit.sums

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            projected = _centred(batch.column("x"), count, sums) @ scaled
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([*projected], pa.list_(pa.float64()))], ["vec_id", "x", "whitened"])

    projected = usable.mapInArrow(run, f"vec_id {kind}, x array<bigint>, whitened array<double>")
    distance = F.aggregate(
        F.zip_with("x", F.lit(fit.sums.tolist()), lambda own, total: (own * fit.count - total).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda total, own: (total + own * own).cast("decimal(38,0)"))
    return projected.select("vec_id", distance.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained)[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
