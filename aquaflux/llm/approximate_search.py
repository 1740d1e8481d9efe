"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on a number of random lines. Around the query's own projection a window is opened on
every line; a vector that lies in enough windows is a likely neighbour and is
verified by its exact cosine. The windows grow (as if the lines were hashed
anew with wider buckets) until enough vectors have been verified.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflux.llm.vector_blocks import search, top, usable


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _kernel(k: int, lines: int, threshold: float, verified: float, least: int, width: float, growth: float):
    def run(query_ids, queries, ids, rows):
        # scaled by the largest component first, so that squares neither overflow nor vanish
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        long, asked = _lengths(rows), _lengths(queries)
        axes = np.random.default_rng(64).standard_normal((rows.shape[1], lines))
        placed = np.ascontiguousarray(((rows / long[:, None]) @ axes).T, dtype=np.float32)
        wanted = ((queries / asked[:, None]) @ axes).astype(np.float32)
        need, enough = int(np.ceil(threshold * lines)), min(len(ids), max(least, int(verified * len(ids))))
        apart = np.empty_like(placed)
        at, of, scores = [], [], []
        steps = 0
        for i in range(len(queries)):
            np.abs(np.subtract(placed, wanted[i][:, None], out=apart), out=apart)

            def inside(steps: int) -> np.ndarray:
                hits = apart <= np.float32(width * growth**steps)
                return np.flatnonzero(np.add.reduce(hits, axis=0, dtype=np.uint8 if lines < 256 else np.int64) >= need)

            # the first windows that hold enough vectors are close to those of the query before
            near = inside(steps)
            while len(near) < enough:
                steps += 1
                near = inside(steps)
            while steps and len(fewer := inside(steps - 1)) >= enough:
                steps, near = steps - 1, fewer
            near = near[ids[near] != query_ids[i]]
            score = (rows[near] * queries[i]).sum(axis=1) / (long[near] * asked[i])
            best = top(score, ids[near], k)
            at.append(np.full(len(best), i))
            of.append(near[best])
            scores.append(score[best])
        return np.concatenate(at), np.concatenate(of), np.concatenate(scores)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, lines: int = 128, threshold: float = 0.7,
                       verified: float = 0.15, least: int = 200, width: float = 0.3, growth: float = 1.2) -> DataFrame:
    """About the ``k`` nearest other vectors of every query, by cosine.

    A candidate is verified when it lies in the windows of at least
    ``threshold`` of the ``lines``; windows start at ``width`` to either side and
    grow by ``growth`` until a share ``verified`` of the vectors, and ``least`` of
    them, has been.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact cosine),
    ties to the smaller vec_id. Rows with a null id, vector or component, one
    that is not finite, or only zeros, take no part.
    """
    rows = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    return search(rows, is_query, k, _kernel(k, lines, threshold, verified, least, width, growth), "double")
