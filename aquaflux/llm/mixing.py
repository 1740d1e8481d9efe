"""Mixing of text sources by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they come). The exponent is found by
bisection, so that the mixture reaches an entropy or keeps a limit on repeats.
Every source is a sequence of epochs, each a permutation of its blocks of
documents, cut off where its token budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Plans up to this length are sent to every task; longer ones are joined by a shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def weights_at(exponent: float, tokens: list[int]) -> list[float]:
    """Normalised weights of sources with these token counts."""
    total = sum(tokens)
    raw = [(n / total) ** exponent for n in tokens]
    return [w / sum(raw) for w in raw]


def find_exponent(tokens: list[int], max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent nearest to the goal, by bisection.

    ``max_repeats``: the lowest exponent at which no source is repeated more than
    so many times as often as the least repeated one. ``min_entropy``: the highest
    exponent at which the weights' entropy is at least this share of the
    largest possible. Exactly one is given.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")

    def flat_enough(exponent: float) -> bool:
        weights = weights_at(exponent, tokens)
        if min_entropy is not None:
            return -sum(w * math.log(w) for w in weights if w) >= min_entropy * math.log(len(tokens))
        rates = [w / n for w, n in zip(weights, tokens)]
        return max(rates) > max_repeats * min(rates)

    if len(tokens) < 2 or flat_enough(1.0):
        return 1.0
    low, high = 0.0, 1.0  # flat enough at low (or nothing is), not at high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high if max_repeats is not None else low


def mix_sources(documents: DataFrame, max_repeats: float | None = 1.5, min_entropy: float | None = None,
                budget: int | None = None, blocks: int = 256) -> DataFrame:
    """Repeat documents (``doc_id``, ``text``, ``source``) so that sources reach their target weights.

    ``budget`` is the mixture's number of tokens; by default it is the least at
    which every document is used at least once. Tokens are words between white
    space, and one for each document's end. Returns the documents' columns with
    ``epoch`` (from 0) and ``position`` (0 to 1, the place in the mixture: in that
    order sources keep their weights throughout), replacing columns of these
    names. A null source is a source of its own; budgets are met to a block,
    the ``blocks``-th part of a source.
    """
    columns = [c for c in documents.columns if c.lower() not in ("epoch", "position")]
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + F.lit(1)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    sizes = documents.groupBy("source", block.alias("block")).agg(F.sum(tokens.cast("bigint")).alias("tokens"))
    # one row for each source reaches the driver
    sources = [(r["source"], r["n"]) for r in sizes.groupBy("source").agg(F.sum("tokens").alias("n")).collect()]
    counts = [n for _, n in sources]
    weights = weights_at(find_exponent(counts, max_repeats, min_entropy), counts) if counts else []
    total = budget or max((n / w for n, w in zip(counts, weights)), default=0)
    goals = documents.sparkSession.createDataFrame(
        [(s, n, w * total / n) for (s, n), w in zip(sources, weights)], "source string, n bigint, repeats double")
    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.round("repeats", 9)) - 1).cast("int")))
    per_epoch = (sizes.alias("s").join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
                 .select("s.source", "block", "tokens", "n", "repeats", epochs.alias("epoch")))
    before = (Window.partitionBy("source", "epoch").orderBy(F.xxhash64("source", "block", "epoch"), "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    done = F.col("epoch") + F.coalesce(F.sum("tokens").over(before), F.lit(0)) / F.col("n")
    half = F.col("tokens") / F.col("n") / 2  # a block is used when the budget reaches its middle
    plan = (per_epoch.withColumn("done", done).where(F.col("done") + half <= F.col("repeats") + 1e-9)
            .groupBy("source", "block").agg(F.collect_list(F.struct(
                "epoch", (F.col("done") / F.greatest("repeats", F.lit(1e-9))).alias("position"))).alias("uses")))
    plan = plan.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "uses")
    few = len(sources) * blocks <= BROADCAST_MAX_ROWS
    # whole rows travel as one column, so that no name of theirs meets one of the plan's
    rows = documents.select(F.struct(*columns).alias("row"), F.col("source").alias("own"), block.alias("at"))
    joined = rows.join(F.broadcast(plan) if few else plan, F.col("own").eqNullSafe(F.col("_source")) & (F.col("at") == F.col("_block")))
    return (joined.select("row", F.explode("uses").alias("use"))
            .select("row.*", F.col("use.epoch").alias("epoch"), F.least("use.position", F.lit(1.0)).alias("position")))
