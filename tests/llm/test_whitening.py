"""Whitening against exact sums and a dense eigensolver, on vectors made up here."""

from collections import defaultdict

import numpy as np
import pytest

from aquaflux.llm.whitening import whiten, whitening_directions

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def check(rows, whole, components):
    n = len(whole)
    total = whole.sum(axis=0)
    away = whole - total / n
    values, found = np.linalg.eigh(away.T @ away / n)
    values, found = values[::-1], found[:, ::-1]
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.component, r.vec_id)):
        got[r.component].append(r)
    assert sorted(got) == list(range(1, components + 1))
    for c, own in got.items():
        assert [r.deviation for r in own] == [int(d) for d in ((n * whole - total) ** 2).sum(axis=1)]
        want = away @ found[:, c - 1] / np.sqrt(values[c - 1])
        mine = np.array([r.whitened for r in own])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-8
        assert own[0].explained == pytest.approx(values[c - 1] / values.sum()) and own[0].identity_error < 1e-9


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(500, 40)) * np.linspace(0.1, 2, 40)).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(values)]
    odd = [(900, None, 0), (901, [None] * 40, 0), (902, [float("nan")] * 40, 0), (903, [1.0, float("-inf")], 0), (904, [1e30], 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    check(whiten(df).collect(), np.floor(64 * values.astype(float)).astype(int) + 1_000_000, 32)


def test_odd_tables(spark):
    frame = lambda vectors: whiten(spark.createDataFrame([(1, v, 0) for v in vectors], SCHEMA))
    assert frame([]).count() == 0 and frame([None, []]).count() == 0
    one = frame([[1.0, 2.0]]).collect()  # a single vector has no variance
    assert [(r.component, r.n, r.deviation, r.whitened) for r in one] == [(1, 1, 0, None), (2, 1, 0, None)]
    # shorter vectors end in zeros, and the second direction has no variance
    short = frame([[1.0], [1.0, 0.0], [3.0, 0.0], []]).collect()
    assert sorted(round(r.whitened, 6) for r in short if r.component == 1) == pytest.approx(sorted(
        (x - 1.25) / np.std([1, 1, 3, 0]) for x in (1, 1, 3, 0)), abs=1e-5)
    assert all(r.whitened is None for r in short if r.component == 2)
    # beyond 64 bits
    assert all(r.deviation is None and abs(r.whitened) == pytest.approx(1) for r in frame([[1e14], [-1e14]]).collect())


@pytest.mark.parametrize("matrix", [
    np.eye(12), np.zeros((3, 3)), np.diag([3.0, 3, 3, 1, 1, 0]), np.ones((5, 5)),
    np.diag(np.repeat([5.0, 1.0], 20)) @ np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0],
], ids=["equal", "zero", "repeated", "one", "clusters"])
def test_repeated_singular_values_have_orthogonal_directions(matrix):
    squares, found = whitening_directions(matrix, len(matrix))
    scale = max(squares[0], 1)
    assert np.allclose(squares, np.linalg.svd(matrix, compute_uv=False) ** 2, atol=1e-13 * scale)
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ found, found * squares, atol=1e-9 * scale)
