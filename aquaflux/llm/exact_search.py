"""Exact top-k search by inner product: branch and bound over blocks of dimensions.

Vectors are held one dimension after the other. Scores build up over a few
dimensions at a time; what the remaining dimensions can still add or take is
bounded by the product of the two vectors' remaining lengths. Candidates that
cannot reach the k-th best score any more are dropped, and later dimensions are
read for the survivors only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from aquaflux.llm.vector_blocks import search, top, usable


def _kernel(k: int, levels: int, step: int):
    def run(query_ids, queries, ids, candidates):
        q, columns = np.floor(levels * queries), np.ascontiguousarray(np.floor(levels * candidates).T)
        width = q.shape[1]
        cuts = list(range(0, width, step))
        rest = lambda x, axis: [np.sqrt((x[:, at:] if axis else x[at:]).__pow__(2).sum(axis=axis)) for at in (*cuts[1:], width)]
        q_rest, c_rest = rest(q, 1), rest(columns, 0)
        exact = max(np.abs(q).max(initial=0), 1) * max(np.abs(columns).max(initial=0), 1) * max(width, 1) < 2**53
        first = q[:, :step] @ columns[:step]
        at, of, scores = [], [], []
        for i in range(len(q)):
            alive = np.flatnonzero(ids != query_ids[i])
            score = first[i, alive]
            for b, start in enumerate(cuts):
                if b:
                    score = score + q[i, start:start + step] @ columns[start:start + step, alive]
                if len(alive) > k and b + 1 < len(cuts):
                    # 1 + a billionth covers rounding in the bound; the scores themselves are whole numbers
                    margin = q_rest[b][i] * c_rest[b][alive] * (1 + 1e-9) + 1
                    least = np.partition(score - margin, len(alive) - k)[len(alive) - k]
                    keep = score + margin >= least
                    alive, score = alive[keep], score[keep]
            if exact:
                whole = score.astype(np.int64)
            else:  # beyond the whole numbers that doubles hold
                whole = np.array([sum(int(x) * int(y) for x, y in zip(q[i], columns[:, j])) for j in alive], dtype=np.int64)
            best = top(whole, ids[alive], k)
            at.append(np.full(len(best), i))
            of.append(alive[best])
            scores.append(whole[best])
        return np.concatenate(at), np.concatenate(of), np.concatenate(scores)

    return run


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, levels: int = 256, step: int = 16) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    Components x (``embedding``) become floor(levels * x). ``is_query`` selects
    the queries among the rows. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, ties to the smaller vec_id, fewer rows where there are fewer
    candidates. Rows with a null id, vector or component, or one that is not
    finite, take no part; rows that repeat an id are candidates of their own.
    Scores must fit a 64-bit integer.
    """
    return search(usable(vectors), is_query, k, _kernel(k, levels, step), "bigint")
