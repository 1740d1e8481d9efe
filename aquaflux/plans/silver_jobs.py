"""Bronze -> silver loads and silver maintenance.

A load reads every bronze line, flattens and types it, keeps one row per
event id, optionally skips ids silver already holds, adds calendar and
processing columns and appends the survivors to silver. The batch is staged
as Parquet in the session's checkpoint folder before it is appended, so the
rows reported, appended and returned are the same even when tasks are
retried or the caller reads the result after silver has changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.operators.events import add_calendar, deduplicate, flatten_events, stamp_processing_date
from aquaflux.schemas import EVENT_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from aquaflux.session import has_data_files, path_exists, remove_own_folder, use_utc, work_dir
from aquaflux.sources.bronze import read_bronze
from aquaflux.sources.layers import LayerCounts, read_silver, write_silver

log = logging.getLogger(__name__)

# Largest number of batch ids shipped to every task to pre-filter silver's ids.
BROADCAST_MAX_IDS = 2_000_000


def _stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_known_ids(spark: SparkSession, batch: DataFrame, silver: DataFrame, batch_ids: int) -> DataFrame:
    """Rows of ``batch`` whose event id silver does not hold; null matches null.

    ``batch`` holds each id once and ``batch_ids`` is its row count. Silver's
    ids are collapsed with ``distinct`` (a map-side partial aggregation), so an
    id silver holds many times, the null id included, costs one row per task
    rather than a skewed partition. When the batch's ids are few (at most
    ``BROADCAST_MAX_IDS``) they are broadcast and silver's id column is
    filtered by a hash probe in each scan task, so silver is never shuffled;
    the ids found are then at most ``batch_ids`` rows and are broadcast to
    the anti-join. Otherwise both sides are shuffled by id.
    """
    keys = batch.select("event_id")
    ids = silver.select("event_id")
    if batch_ids <= BROADCAST_MAX_IDS:
        known = ids.join(F.broadcast(keys), ids.event_id.eqNullSafe(keys.event_id), "left_semi").distinct()
        return batch.join(F.broadcast(known), batch.event_id.eqNullSafe(known.event_id), "left_anti")
    known = ids.distinct()
    return batch.join(known, batch.event_id.eqNullSafe(known.event_id), "left_anti")


def load_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    mode: str = "new_only",
    as_of=None,
    modified_after=None,
) -> tuple[DataFrame, LayerCounts]:
    """Load bronze into silver; returns the appended rows and the counts.

    ``mode="new_only"`` (default) drops events whose id silver already holds,
    so a rerun appends nothing. ``mode="append"`` appends every unique event
    of bronze again, as a plain rerun of the load does.
    ``modified_after`` restricts the read to bronze files modified after
    that instant (see ``read_bronze``); by default all of bronze is read.
    Counts: ``read`` raw lines, ``unique`` distinct event ids, ``written``
    rows appended.
    """
    if mode not in ("new_only", "append"):
        raise ValueError(f"unknown load mode: {mode}")
    use_utc(spark)
    if not has_data_files(spark, bronze_path):
        log.warning("bronze at %s is missing or empty; nothing to load", bronze_path)
        return spark.createDataFrame([], SILVER_SCHEMA), LayerCounts()
    raw = read_bronze(spark, bronze_path, recursive=True, modified_after=modified_after)
    events = deduplicate(flatten_events(raw), count_as="_lines")
    staged, unique_path = _stage(spark, events, "bronze-unique")
    totals = staged.agg(F.count(F.lit(1)).alias("u"), F.sum("_lines").alias("r")).first()
    counts = LayerCounts(read=int(totals.r or 0), unique=int(totals.u))
    batch = staged.select(*EVENT_COLUMNS)
    if mode == "new_only":
        silver = read_silver(spark, silver_path, missing_ok=True)
        if silver is not None:
            batch = drop_known_ids(spark, batch, silver, counts.unique)
    batch = add_calendar(stamp_processing_date(batch, as_of)).select(*SILVER_COLUMNS)
    appended, _ = _stage(spark, batch, "silver-batch")
    counts.written = appended.count()
    if counts.written:
        write_silver(appended, silver_path)
    # the appended rows stay staged: they back the returned DataFrame
    remove_own_folder(spark, unique_path)
    log.info(
        "silver load (%s): %d bronze lines, %d unique events, %d rows appended to %s",
        mode, counts.read, counts.unique, counts.written, silver_path,
    )
    return appended, counts


def append_silver(spark: SparkSession, rows: DataFrame, silver_path: str) -> None:
    """Append silver rows as they are (partitioned by estado, ano, mes)."""
    use_utc(spark)
    write_silver(rows, silver_path)


def compact_silver(spark: SparkSession, silver_path: str, out_path: str) -> DataFrame:
    """Rewrite silver so each event id keeps one row; returns the compacted layer.

    The survivor of each id is chosen deterministically (latest event time,
    then the other columns), so compacting again changes nothing. The result
    is written to ``out_path`` partitioned like silver; swap it in for the
    old folder once written.
    """
    use_utc(spark)
    if path_exists(spark, out_path):
        raise ValueError(f"output folder already exists: {out_path}")
    silver = read_silver(spark, silver_path)
    write_silver(deduplicate(silver.select(*SILVER_COLUMNS)), out_path)
    return read_silver(spark, out_path)


def state_month(silver: DataFrame, estado: str, ano: int, mes: str) -> DataFrame:
    """One state's readings for one month; a partition filter, so only that
    directory is listed and read."""
    return silver.where(
        (F.col("estado") == F.lit(estado)) & (F.col("ano") == F.lit(ano)) & (F.col("mes") == F.lit(mes))
    )


__all__ = [
    "append_silver",
    "compact_silver",
    "drop_known_ids",
    "load_silver",
    "state_month",
]
