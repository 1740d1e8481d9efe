"""Whitening of embeddings: QR of the centred rows, then a bidiagonal qd solver.

Every task reduces its centred rows to a triangular factor as wide as the
vectors, and factors are merged pairwise up a tree, so that one small matrix
stands for all rows. Its singular values and directions are those of the
centred table; no covariance matrix is formed, so small variances keep their
digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
           "identity_error double")
#: Factors merged by one task on each level of the tree.
FAN_IN = 32
_EPS, _TINY = np.finfo(float).eps, np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper off-diagonal and right transform P of a square matrix: U' matrix P is bidiagonal."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < n:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform with a shift; also returns the values it passes through."""
    d, new_q, new_e, passed = q[0] - shift, [], [], []
    for i, own in enumerate(e):
        passed.append(d)
        new_q.append(d + own)
        t = q[i + 1] / max(new_q[-1], _TINY)
        new_e.append(own * t)
        d = d * t - shift
    return [*new_q, d], new_e, [*passed, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by the dqds algorithm.

    The transform without a shift yields the trace of the inverse, and with it
    a shift that never passes the smallest value, so no difference loses digits.
    """
    found, blocks = [], [(list(diagonal ** 2), list(above ** 2), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        for _ in range(1000 * len(q)):
            split = next((i for i in reversed(range(len(e))) if e[i] <= _EPS ** 2 * (base + min(q[i], q[i + 1])) or e[i] <= _TINY), None)
            if split is not None:
                blocks += [(q[:split + 1], e[:split], base), (q[split + 1:], e[split + 1:], base)]
                break
            if len(q) == 1:
                found.append(base + max(q[0], 0.0))
                break
            q, e, passed = _qd(q, e, 0.0)
            shift = 0.0 if min(passed) <= _TINY else (1 - 4 * len(q) * _EPS) / sum(1 / d for d in passed)
            if shift > _EPS * base:
                shifted = _qd(q, e, shift)
                if min(shifted[2]) >= 0:
                    q, e, base = shifted[0], shifted[1], base + shift
        else:
            raise RuntimeError("singular values did not settle")
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of an upper bidiagonal matrix B for one squared singular value.

    B'B - value is factorised from both ends; where the two meet with the least
    remainder, the vector starts and follows from both factorisations.
    """
    n, q, e, off = len(diagonal), diagonal ** 2, above ** 2, diagonal[:-1] * above
    least = max(_EPS ** 2 * (q.max() + e.max(initial=0)), _TINY)
    value = value * (1 - 4 * _EPS) - least  # just below, so that no pivot of a repeated value is zero over zero
    safe = lambda x: x if abs(x) > least else least
    down, up, s, p = np.ones(n), np.ones(n), np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        down[i] = safe(s[i] + q[i])
        s[i + 1] = e[i] * (s[i] / down[i]) - value
    for i in reversed(range(n - 1)):
        up[i + 1] = safe(e[i] + p[i + 1])
        p[i] = q[i] * (p[i + 1] / up[i + 1]) - value
    at, y = int(np.argmin(np.abs(s + p + value))), np.zeros(n)
    y[at] = 1.0
    for i in reversed(range(at)):
        y[i] = -off[i] / down[i] * y[i + 1]
    for i in range(at, n - 1):
        y[i + 1] = -off[i] / up[i + 1] * y[i]
    return y / np.linalg.norm(y)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` right singular vectors (columns) of an upper bidiagonal matrix.

    ``values`` has all its squared singular values. Those closer than a
    millionth, or too small to be told from zero, share a space in which single
    vectors may coincide; there, inverse iteration of them all completes it.
    """
    full = np.diag(diagonal) + np.diag(above, 1)
    full, found, first, rng = full.T @ full, [], 0, np.random.default_rng(1)
    zero = (len(values) * _EPS) ** 2 * values[0]
    while first < count:
        last = first + 1
        while last < len(values) and (values[last - 1] - values[last] <= 1e-6 * values[last - 1] or values[last - 1] <= zero):
            last += 1
        own = np.array([twisted_vector(diagonal, above, v) for v in values[first:last]]).T
        if last - first > 1:
            near = full - (values[first:last].mean() - 1e-14 * (values[0] or 1)) * np.eye(len(values))
            own = np.linalg.qr(own + 1e-12 * rng.normal(size=own.shape))[0]
            for _ in range(3):
                own = np.linalg.qr(np.linalg.solve(near, own))[0]
            own = own @ np.linalg.eigh(own.T @ full @ own)[1][:, ::-1]
        found.append(own)
        first = last
    # directions of almost no variance are what the others leave
    basis, signs = np.linalg.qr(np.hstack(found)[:, :count])
    return basis * np.sign(np.diag(signs))


def whitening_directions(factor: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and right singular vectors (columns) of a matrix, largest first."""
    width = factor.shape[1]
    square = np.vstack([np.linalg.qr(factor, mode="r"), np.zeros((max(0, width - len(factor)), width))])
    scale = np.abs(square).max(initial=0) or 1.0
    diagonal, above, right = bidiagonalise(square / scale)
    values = squared_singular_values(diagonal, above)
    vectors = right @ directions(diagonal, above, values, min(components, width))
    values = values[:components]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values * scale ** 2, vectors


def _merge(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    factor = np.zeros((0, width))
    for batch in batches:
        for own in batch.column(0):
            factor = np.linalg.qr(np.vstack([factor, own.values.to_numpy().reshape(-1, width)]), mode="r")
    if len(factor):
        yield pa.RecordBatch.from_arrays([pa.array([factor.ravel()])], names=["factor"])


def whiten(vectors: DataFrame, components: int = 32, levels: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project every vector on the strongest directions of the table, each scaled to variance one.

    Entries c of ``embedding`` become the whole numbers floor(levels * c) +
    shift, so that sums and means are exact on any partitioning. Returns one
    row per vector and component (numbered from 1 by falling variance; as many
    as the vectors have dimensions, at most ``components``): ``vec_id``,
    ``component``, ``n`` (vectors), ``deviation`` (the sum over dimensions of
    (n * x - S)^2, where S is the dimension's sum; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity at most).

    Vectors that are null or hold null, NaN, infinite or, as whole numbers, over
    62-bit entries take no part. Shorter vectors are padded with zeros. Rows
    that repeat an id are vectors of their own. A component without variance has
    a null ``whitened``; an empty table gives an empty result.
    """
    spark, limit = vectors.sparkSession, 2.0 ** 62 / levels
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where("embedding IS NOT NULL")
    whole = rows.where(fits).select("vec_id", F.transform("embedding", lambda c: F.floor(c * levels) + F.lit(shift)).alias("x"))
    # one row per dimension reaches the driver; empty vectors have a null one
    sums = {r[0]: r[1:] for r in whole.select(F.posexplode_outer("x").alias("at", "x")).groupBy("at").agg(
        F.count(F.lit(1)), F.sum(F.col("x").cast("decimal(38,0)")), F.max(F.abs("x"))).collect()}
    n = sum(sums[at][0] for at in (None, 0) if at in sums)
    width = len(sums) - (None in sums)
    if not n or not width:
        return spark.createDataFrame([], _SCHEMA)
    total = [int(sums[j][1]) + shift * (n - sums[j][0]) for j in range(width)]
    kind = np.int64 if n * max(shift, *(sums[j][2] for j in range(width))) < 2 ** 62 else object

    def apart(column: pa.ListArray) -> np.ndarray:
        """n * x - S of every row."""
        x = np.full((len(column), width), shift, np.int64)
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        x[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        return x.astype(kind) * n - np.array(total, kind)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (np.linalg.qr(apart(b.column(1)).astype(float) / n, mode="r") for b in batches if b.num_rows)
        yield from _merge((pa.RecordBatch.from_arrays([pa.array([r.ravel()])], names=["factor"]) for r in blocks), width)

    factors = whole.mapInArrow(reduce_rows, "factor array<double>")
    parts = whole.rdd.getNumPartitions()
    while True:
        parts = -(-parts // FAN_IN)
        factors = factors.repartition(parts).mapInArrow(lambda batches: _merge(batches, width), "factor array<double>")
        if parts == 1:
            break
    factor = np.array(factors.first()[0]).reshape(-1, width)
    squares, found = whitening_directions(factor, components)
    variance, spread = squares / n, float((factor ** 2).sum()) / n
    some = squares > (_EPS * max(n, width)) ** 2 * squares[0]
    project = found[:, some] / np.sqrt(variance[some])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((project.shape[1],) * 2)
        for batch in batches:
            w = apart(batch.column(1)).astype(float) / n @ project
            gram += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([gram.ravel()])], names=["gram"])

    error = None
    if some.any():
        cells = whole.mapInArrow(products, "gram array<double>").select(F.posexplode("gram").alias("at", "value"))
        gram = np.array([r[1] for r in sorted(cells.groupBy("at").agg(F.sum("value")).collect())])
        error = float(np.abs(gram.reshape(project.shape[1], -1) / n - np.eye(project.shape[1])).max())
    share = [float(v / spread) if spread else None for v in variance]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, k = apart(batch.column(1)), len(share)
            away = own.astype(float)
            w = np.zeros((len(own), k))
            w[:, some] = away / n @ project
            large = (away ** 2).sum(axis=1) >= 2.0 ** 63 * (1 - 1e-9)
            deviation = (np.where(large[:, None], 0, own) ** 2).sum(axis=1).astype(np.int64)
            size = len(own) * k
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(own)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))), pa.array(np.full(size, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(large, k)), pa.array(w.ravel(), mask=np.tile(~some, len(own))),
                pa.array(share * len(own), pa.float64()), pa.array([error] * size, pa.float64()),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(scores, _SCHEMA)
