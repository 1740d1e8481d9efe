"""Connected components of a link table, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaflux.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, max_rounds: int = 60) -> DataFrame:
    """Map every linked node to the smallest node it is connected with.

    ``links`` has two bigint columns, ``a`` and ``b``; null ends and self-links
    are ignored. Returns ``node`` and ``root``, one row per linked node that is
    not a root itself. Each round first points every node's larger neighbours,
    then its smaller ones, at its smallest neighbour; long chains shrink
    geometrically. Rounds are written to the shared folder, and nothing but two
    numbers per round reaches the driver.
    """
    stars = staging.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    before = _digest(stars)
    for _ in range(max_rounds):
        if before[0] == 0:
            return stars
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node <> root").distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        following = staging.write(small.union(low).distinct(), "links")
        after = _digest(following)
        staging.clear(stars)
        stars = following
        if after == before:
            return stars
        before = after
    raise RuntimeError(f"links did not settle within {max_rounds} rounds")


def _digest(stars: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), total).first())
