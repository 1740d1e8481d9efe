"""Resharding that moves the fewest bytes: a minimum-cost flow between shards.

Old shards supply their bytes, new shards take up to their capacity, and a
byte that changes shards costs one. The flow says how much goes from where to
where; blocks of documents realise it, and only shards that gain or lose a
block are rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aquaflux.session import work_dir

SIZE = "coalesce(octet_length(text), 0) + 1L"


def min_cost_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """Units sent from each source to each sink at the least total cost.

    The capacities hold the whole supply together. Sends along the cheapest
    path that is left, which may take back what an earlier path sent.
    """
    left, room = list(supply), list(capacity)
    flow = [[0] * len(room) for _ in left]
    for source in range(len(left)):
        while left[source]:
            # cheapest ways from the source to every sink, over sinks that pass on what they got from others
            best, via = list(cost[source]), [(source, None)] * len(room)
            changed = True
            while changed:
                changed = False
                for j in range(len(room)):
                    for i in range(len(left)):
                        if flow[i][j]:
                            for k in range(len(room)):
                                price = best[j] - cost[i][j] + cost[i][k]
                                if price < best[k]:
                                    best[k], via[k], changed = price, (i, j), True
            end = min((j for j in range(len(room)) if room[j]), key=lambda j: best[j])
            path, j = [], end
            while j is not None:
                i, back = via[j]
                path.append((i, j, back))
                j = back
            amount = min([left[source], room[end], *(flow[i][b] for i, _, b in path if b is not None)])
            for i, j, back in path:
                flow[i][j] += amount
                if back is not None:
                    flow[i][back] -= amount
            left[source] -= amount
            room[end] -= amount
    return flow


def assign_blocks(blocks: dict[int, list[int]], capacity: Sequence[int]) -> dict[int, list[int]]:
    """The new shard of every block, given each old shard's block sizes.

    Blocks fill the flow's amounts, largest first. A block that fits into no
    remaining amount goes where most capacity is left, so that two shards end
    up apart from their capacities by one block at most.
    """
    cost = [[int(i != j) for j in range(len(capacity))] for i in blocks]
    flow = min_cost_flow([sum(b) for b in blocks.values()], capacity, cost)
    room, target, over = list(capacity), {k: [0] * len(b) for k, b in blocks.items()}, []
    for (old, sizes), amounts in zip(blocks.items(), flow):
        for at in sorted(range(len(sizes)), key=lambda x: (-sizes[x], x)):
            # staying comes first, then the shard that still expects most
            j = max(range(len(amounts)), key=lambda x: (amounts[x] >= sizes[at] and x == old, amounts[x]))
            if amounts[j] < sizes[at]:
                over.append((sizes[at], old, at))
                continue
            amounts[j] -= sizes[at]
            room[j] -= sizes[at]
            target[old][at] = j
    for size, old, at in sorted(over, key=lambda x: (-x[0], x[1], x[2])):
        j = max(range(len(room)), key=lambda x: (room[x], x == old))
        room[j] -= size
        target[old][at] = j
    return target


def reshard(documents: DataFrame, old_shard: Column, shards: int, weights: Sequence[float] | None = None,
            buckets: int = 1024, file_bytes: int = 32 << 20) -> DataFrame:
    """Move documents from their old shards to ``shards`` new ones, moving the fewest bytes.

    ``old_shard`` gives each row's present shard as an integer; old shard i
    and new shard i are the same place; rows without one (null) all move. New capacities are equal, or follow
    ``weights``. A document's size is its text's UTF-8 bytes (null: none) plus 1.
    Blocks are hash buckets of equal texts; a bucket much heavier than others,
    as one text with very many copies makes it, is divided by doc_id. Rows of shards that
    gain or lose a block are written anew to the shared folder. Returns the
    rows with ``shard`` and ``slot`` (gapless from 0 in each shard) added; if
    the input has columns of these names, they are replaced.
    """
    spark = documents.sparkSession
    keep = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    sized = documents.select(
        F.struct(*keep).alias("row"), F.coalesce(old_shard.cast("int"), F.lit(-1)).alias("old"), F.expr(SIZE).alias("size"),
        F.pmod(F.xxhash64("text"), F.lit(buckets)).cast("int").alias("bucket"),
        F.xxhash64("doc_id").alias("id_hash"))
    weighed = sized.groupBy("old", "bucket").agg(F.sum("size").alias("bytes"))
    total = weighed.agg(F.sum("bytes"), F.countDistinct("old")).first()
    target = max(1, (total[0] or 0) // (shards * buckets))
    parts = weighed.select("old", "bucket", F.greatest(F.lit(1), F.ceil(F.col("bytes") / (4 * target))).cast("int").alias("parts"))
    cut = (sized.join(F.broadcast(parts), ["old", "bucket"])  # at most ``buckets`` rows for each old shard
           .withColumn("part", F.pmod("id_hash", F.col("parts")).cast("int")))
    measured = cut.groupBy("old", "bucket", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    found = measured.orderBy("old", "bucket", "part").collect()
    blocks: dict[int, list] = {}
    for r in found:
        blocks.setdefault(r["old"], []).append(r)
    capacity = _capacities(total[0] or 0, weights or [1.0] * shards)
    goals = assign_blocks({k: [r["bytes"] for r in b] for k, b in blocks.items()}, capacity)
    slots, plan, changed = [0] * shards, [], set()
    for old, own in blocks.items():
        for r, new in zip(own, goals[old]):
            plan.append((old, r["bucket"], r["part"], new, slots[new]))
            slots[new] += r["rows"]
            if new != old:
                changed |= {old, new}
    where = spark.createDataFrame(plan, "old int, bucket int, part int, shard int, base bigint")
    files = max(1, math.ceil(max(capacity) / file_bytes))
    moved = (cut.join(F.broadcast(where), ["old", "bucket", "part"])
             .withColumn("file", F.col("shard") * files + F.pmod("bucket", F.lit(files))))
    inside = Window.partitionBy("file", "old", "bucket", "part").orderBy("row.doc_id", "size", "row.text")
    placed = (moved.repartition(shards * files, "file")
              .withColumn("slot", F.col("base") + F.row_number().over(inside) - 1)
              .select("row.*", "slot", "shard"))
    path = work_dir(spark, "shards")
    placed.where(F.col("shard").isin(sorted(changed))).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(placed.schema).parquet(path)
    still = [j for j in range(shards) if j not in changed]
    return written.union(placed.where(F.col("shard").isin(still))) if still else written


def _capacities(total: int, weights: Sequence[float]) -> list[int]:
    ends = [round(total * sum(weights[:i]) / sum(weights)) for i in range(len(weights) + 1)]
    return [b - a for a, b in zip(ends, ends[1:])]
