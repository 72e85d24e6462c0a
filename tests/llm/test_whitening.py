"""Whitened embeddings against NumPy, with copies, odd rows and flat components."""

import numpy as np
import pytest

from trialflow.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string"


def plain(x, weights, components):
    mean = np.average(x, axis=0, weights=weights)
    variance, axes = np.linalg.eigh(np.cov(x.T, aweights=weights, bias=True))
    order = np.argsort(-variance)[:components]
    return (x - mean) @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_numpy(spark, count_copies):
    random = np.random.default_rng(5)
    own = random.normal(0, [3, 2, 1, 0.5, 0.2], (60, 5)).astype(np.float32)
    vectors = np.concatenate([own, own[:1].repeat(40, 0), own[5:9]])
    rows = [(i % 90, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(200, None, "x"), (201, [1.0, None, 1.0, 1.0, 1.0], "x"), (202, [float("nan")] * 5, "x"), (203, [float("inf")] * 5, "x"), (204, [1e30] * 5, "x"), (205, [1.0], "x"), (206, [], "x")]
    got = whiten_embeddings(spark.createDataFrame(rows + odd, SCHEMA), 3, count_copies=count_copies).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct, at, copies = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    weights = copies if count_copies else np.ones(len(distinct), int)
    white, explained = plain(distinct, weights, 3)
    n, total = weights.sum(), weights @ distinct
    found = sorted((r.vec_id, r.deviation, *np.abs(r.whitened)) for r in got)
    want = sorted((i % 90, int(((n * x[i] - total) ** 2).sum()), *np.abs(white[at.ravel()[i]])) for i in range(len(x)))
    assert np.allclose(np.array(found, float), np.array(want, float), rtol=1e-9)
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert got[0].explained == pytest.approx(explained.tolist())


def test_flat_and_empty_tables(spark):
    flat = whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [1.0, 3.0], ""), (2, [1.0, 3.0], "")], SCHEMA)).collect()
    assert len(flat) == 3 and all(abs(r.whitened[0]) == pytest.approx(1) and r.whitened[1] == 0 for r in flat)
    assert flat[0].explained == [1.0, 0.0]
    one = whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "")], SCHEMA)).first()
    assert (one.whitened, one.deviation, one.identity_error) == ([0.0, 0.0], 0, 0.0)
    assert whiten_embeddings(spark.createDataFrame([(1, None, "")], SCHEMA)).collect() == []
