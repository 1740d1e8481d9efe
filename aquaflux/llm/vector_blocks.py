"""A stated set of query vectors against all vectors, block by block.

Vectors are packed into blocks of bounded size. Every block of candidates
meets every block of queries in a task of its own, which returns only its best
few for each query; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: From ids and rows of the queries and of the candidates to (query index, candidate index, score) of the best.
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows without nulls, NaN or infinities."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def _packed(vectors: DataFrame, blocks: int, width: int, name: str) -> DataFrame:
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    rows = vectors.select(F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int").alias(name),
                          F.struct("vec_id", padded.alias("v")).alias("row"))
    return rows.groupBy(name).agg(F.collect_list("row").alias("rows")).select(
        name, F.transform("rows", lambda r: r["vec_id"]).alias(f"{name}_ids"),
        F.flatten(F.transform("rows", lambda r: r["v"])).alias(f"{name}_values"))


def search(vectors: DataFrame, is_query: Column, k: int, kernel: Kernel, score_type: str, query_block: int = 512,
           candidate_block: int = 4096) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` comes from ``usable``; shorter vectors are padded with zeros. A
    query's own id is no candidate; a query id that is repeated is searched once,
    with its least vector. Ties go to the smaller vec_id. Without
    queries or candidates the result is empty.
    """
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    n_queries = queries.count()
    query_blocks = max(1, -(-n_queries // query_block))
    asked = _packed(queries, query_blocks, width, "q")
    offered = _packed(vectors, max(1, -(-n // candidate_block)), width, "c")
    pairs = offered.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(asked, "q")
    pairs = pairs.select("q_ids", "q_values", "c_ids", "c_values").repartition(F.hash("q_ids", "c_ids"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, q, other, c = (batch.column(j)[i].values.to_numpy(zero_copy_only=False) for j in range(4))
                at, of, score = kernel(ids, q.reshape(len(ids), width), other, c.reshape(len(other), width))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(other[of]), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(best, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, best first, ties to the smaller id."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        some = np.flatnonzero(score >= least)
        return some[np.lexsort((ids[some], -score[some]))][:k]
    return np.lexsort((ids, -score))
