"""Corrections: bring silver up to the latest published version of every event.

The normal load skips ids that silver holds, so a corrected reading never
reaches it. The merge replaces such events. Only partitions that lose or gain
a row are read in full and rewritten; a merge that changes nothing writes
nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aquaflux.operators.events import add_calendar, deduplicate, flatten_events, stamp_processing_date
from aquaflux.plans.silver_jobs import BROADCAST_MAX_IDS
from aquaflux.schemas import EVENT_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA
from aquaflux.session import remove_own_folder, use_utc, work_dir
from aquaflux.sources.bronze import parse_messages
from aquaflux.sources.layers import empty_partitions, overwrite_silver_partitions, read_silver, write_silver

log = logging.getLogger(__name__)


@dataclass
class MergeCounts:
    """Events that a merge added to silver, and events whose rows it replaced."""

    inserted: int = 0
    replaced: int = 0


def latest_versions(messages: DataFrame) -> DataFrame:
    """The latest published version of every event, as typed event columns.

    ``messages`` has ``message_id``, ``publish_time`` and ``value``. The latest
    ``publish_time`` wins, then the highest ``message_id``, then the greatest
    ``value`` in byte order. Messages without an event id or a readable time
    are no versions.
    """
    order = ("publish_time", "message_id", "value")
    events = flatten_events(parse_messages(messages, keep=order), keep=order)
    usable = events.where("event_id IS NOT NULL AND timestamp_evento IS NOT NULL")
    return deduplicate(usable, "event_id", prefer=order).select(*EVENT_COLUMNS)


#: A partition with more rows than this is rewritten by several tasks.
ROWS_PER_TASK = 2_000_000
_PLACE = T.StructType([SILVER_SCHEMA[c] for c in SILVER_PARTITIONS])


def _partition() -> Column:
    """One text per partition; a filter on it reads matching folders only."""
    return F.to_json(F.struct(*SILVER_PARTITIONS), {"ignoreNullFields": "false"})


def _rewritten(old: DataFrame, changed: DataFrame) -> DataFrame:
    """``old`` rows of whole partitions without those of changed events, and the changed rows, dealt by partition.

    Each changed event sends a mark to every partition in ``_from``, so that silver's rows move once only.
    """
    marks = changed.select("event_id", F.explode("_from").alias("_p")).select(
        "event_id", *[F.from_json("_p", _PLACE)[c].alias(c) for c in SILVER_PARTITIONS], F.lit(1).alias("_kind"))
    rows = (old.select(*SILVER_COLUMNS, F.lit(0).alias("_kind"))
            .unionByName(changed.select(*SILVER_COLUMNS, F.lit(2).alias("_kind")))
            .unionByName(marks, allowMissingColumns=True))
    # rows without an id are never replaced; a number of its own for each keeps them from forming one large group
    largest = old.groupBy(*SILVER_PARTITIONS).count().agg(F.max("count")).first()[0] or 0
    own = F.when(F.col("event_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("event_id"))
    dealt = rows.withColumn("_slot", F.pmod(own, F.lit(1 + largest // ROWS_PER_TASK)).cast("int"))
    place = [*SILVER_PARTITIONS, "_slot"]
    event = Window.partitionBy(*place, "event_id", "_own")
    marked = dealt.repartition(*place).withColumn("_own", own).withColumn("_top", F.max("_kind").over(event))
    return marked.where("_kind = 2 OR _top = 0").select(*SILVER_COLUMNS)


def merge_corrections(spark: SparkSession, messages: DataFrame, silver_path: str, as_of: dt.date | None = None) -> MergeCounts:
    """Give every delivered event exactly one row in silver: its latest version.

    Replaced and new rows are stamped with ``as_of`` (default: today, UTC) and lie in
    the partition of their own time; rows of events without a version stay as
    they are, copies included. Neither the order of messages nor redeliveries
    matter, and a second merge with the same ``as_of`` changes nothing.

    The new partitions are complete before the first old one is replaced, and
    each is replaced as a whole. A partition that only loses rows is emptied
    last, so that no reader misses an event that moves.
    """
    use_utc(spark)
    folders = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        folders.append(work_dir(spark, name))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    latest = stage(add_calendar(stamp_processing_date(latest_versions(messages), as_of)).select(*SILVER_COLUMNS), "latest-versions")
    silver = read_silver(spark, silver_path, missing_ok=True)
    if silver is None:
        counts = MergeCounts(inserted=latest.count())
        if counts.inserted:
            write_silver(latest, silver_path)
        for folder in folders:
            remove_own_folder(spark, folder)
        return counts
    # ids of the batch go to every task where they are few; silver is then filtered where it lies
    small = F.broadcast if latest.count() <= BROADCAST_MAX_IDS else (lambda df: df)
    row = F.struct(*SILVER_COLUMNS)
    held = silver.join(small(latest.select("event_id")), "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(row).alias("_held"), F.collect_set(_partition()).alias("_from"))
    differs = F.col("_rows").isNull() | (F.col("_rows") > 1) | ~F.col("_held").eqNullSafe(row)
    changed = stage(latest.join(held, "event_id", "left").where(differs).select(*SILVER_COLUMNS, "_rows", "_from"), "changed-events")
    totals = changed.agg(F.count(F.lit(1)), F.count("_rows")).first()
    counts = MergeCounts(inserted=totals[0] - totals[1], replaced=totals[1])
    if totals[0]:
        places = F.array_union(F.array(_partition()), F.coalesce("_from", F.array().cast("array<string>")))
        # as many rows as silver has partitions at most
        touched = [r[0] for r in changed.select(F.explode(places).alias("p")).distinct().collect()]
        filled = {r[0] for r in changed.select(_partition()).distinct().collect()}
        losing = [p for p in touched if p not in filled]
        if losing:
            kept = silver.where(_partition().isin(losing)).join(small(changed.select("event_id")), "event_id", "left_anti")
            filled |= {r[0] for r in kept.select(_partition()).distinct().collect()}
        overwrite_silver_partitions(_rewritten(silver.where(_partition().isin(touched)), changed), silver_path, dealt=True)
        emptied = [p for p in losing if p not in filled]
        if emptied:
            empty_partitions(silver.where(_partition().isin(emptied)))
    for folder in folders:
        remove_own_folder(spark, folder)
    log.info("merge into %s: %d events inserted, %d replaced", silver_path, counts.inserted, counts.replaced)
    return counts
