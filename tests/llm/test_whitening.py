"""Whitened embeddings against numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marginflow.llm import whitening

ROWS = "vec_id bigint, embedding array<float>, cells string"


def frame(spark, vectors: list):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate(vectors)], ROWS)


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy(spark, count_copies):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    rows = [*vectors, *[vectors[0]] * 40, None, [], [1, None, 0, 0, 0], [float("nan")] * 5, [float("inf"), 0, 0, 0, 0]]
    result, model, error = whitening.whiten(frame(spark, rows), components=3, count_copies=count_copies)
    found = {r.vec_id: r for r in result.collect()}
    assert sorted(found) == list(range(100))

    cells = np.floor(64 * np.stack(rows[:100]).astype(np.float64))
    fit = cells if count_copies else np.unique(cells, axis=0)
    mean = fit.mean(axis=0)
    variances, vectors_by_column = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    assert model.n == len(fit) and model.sums == fit.sum(axis=0).tolist()
    assert np.allclose(model.variances, variances[::-1][:3], rtol=1e-12)
    for k in range(3):
        wanted = (cells - mean) @ vectors_by_column[:, -1 - k] / np.sqrt(variances[-1 - k])
        got = np.array([found[i].whitened[k] for i in range(100)])
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-9
    assert error < 1e-9


def test_tables_without_spread(spark):
    assert whitening.whiten(frame(spark, []))[0].collect() == []
    assert whitening.whiten(frame(spark, [None]))[0].collect() == []
    same, model, error = whitening.whiten(frame(spark, [[1, 2]] * 3))
    assert [r.whitened for r in same.collect()] == [[], [], []] and model.n == 1 and error == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(frame(spark, [[1], [1, 2]]))
