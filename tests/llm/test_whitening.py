"""Whitened embeddings against eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from shelfcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string, component string"


def rows_of(vectors):
    return [(k, None if vector is None else [None if entry is None else float(entry) for entry in vector], "a", "b", "c")
            for k, vector in enumerate(vectors)]


def test_equals_the_full_eigendecomposition(spark):
    sound = np.random.default_rng(3).standard_normal((60, 12)) * np.linspace(3, 0.5, 12)
    sound[7] = sound[8] = sound[9]
    damaged = [None, [], [None] + [0.5] * 11, [np.nan] * 12, [np.inf] + [0.0] * 11, [1.0] * 5]
    result = whiten(spark.createDataFrame(rows_of([*sound, *damaged]), SCHEMA), components=3)
    found = sorted(result.collect(), key=lambda row: (row.vec_id, row.component))
    assert [(row.vec_id, row.component) for row in found] == [(k, c) for k in range(60) for c in (1, 2, 3)]

    x = np.floor(64 * sound.astype(np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    count, sums = len(fit), fit.sum(0)
    centred = (fit * count - sums) / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    want = ((x * count - sums) / count) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([row.whitened for row in found]).reshape(-1, 3)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert [int(row.deviation) for row in found[::3]] == ((x * count - sums) ** 2).sum(1).tolist()
    assert {row.n for row in found} == {58}
    assert np.allclose([row.explained for row in found[:3]], values[:-4:-1] / values.sum(), rtol=1e-9)
    assert max(row.identity_error for row in found) < 1e-9


def test_fewer_directions_than_components(spark):
    line = [[k, 2 * k, 0, 0] for k in range(9)]
    found = whiten(spark.createDataFrame(rows_of(line), SCHEMA), components=3).collect()
    assert {row.component for row in found} == {1} and len(found) == 9
    assert found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 4])
def test_nothing_to_compare(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect() == []
