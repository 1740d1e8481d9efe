"""Silver -> gold: the full rebuild and the incremental refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.operators.events import stamp_processing_time
from aquaflux.operators.rollups import daily_summary, event_date, gold_metrics
from aquaflux.schemas import GOLD_COLUMNS, GOLD_KEYS, GOLD_PARTITIONS, GOLD_SCHEMA
from aquaflux.session import remove_own_folder, use_utc, work_dir
from aquaflux.sources.layers import LayerCounts, overwrite_gold_partitions, read_gold, read_silver, write_gold
from aquaflux.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Largest number of touched unit-days shipped to every task in a refresh.
BROADCAST_MAX_KEYS = 1_000_000

# Largest number of states listed literally as a partition filter in a refresh.
MAX_LISTED_STATES = 10_000


def _stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def build_gold(spark: SparkSession, silver_path: str, gold_path: str, as_of=None) -> LayerCounts:
    """Roll all of silver up into gold and replace gold wholly.

    When silver is missing or holds no data files the build is skipped and
    gold is left as it is (``skipped=True``); any other read error is raised.
    Counts: ``read`` silver rows, ``written`` gold rows. The rollup is staged
    before gold is replaced, so the counts are those of the written rows.
    """
    use_utc(spark)
    silver = read_silver(spark, silver_path, missing_ok=True)
    if silver is None:
        log.warning("silver at %s is missing or empty; gold left untouched", silver_path)
        return LayerCounts(skipped=True)
    with_rows = silver.groupBy(
        "estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")
    ).agg(*_gold_aggs(), F.count(F.lit(1)).alias("_rows"))
    staged, stage_path = _stage(spark, _finish(with_rows, as_of), "gold-build")
    totals = staged.agg(F.count(F.lit(1)).alias("g"), F.sum("_rows").alias("s")).first()
    write_gold(staged.select(*GOLD_COLUMNS), gold_path)
    remove_own_folder(spark, stage_path)
    counts = LayerCounts(read=int(totals.s or 0), written=int(totals.g))
    log.info("gold build: %d silver rows read, %d gold rows written to %s", counts.read, counts.written, gold_path)
    return counts


def gold_versions(spark: SparkSession, root: str, name: str = "telemetry_gold") -> VersionedTable:
    """Gold kept in versions under ``root``; SQL readers of ``name`` follow the current one."""
    return VersionedTable(spark, name, root, GOLD_SCHEMA, GOLD_PARTITIONS)


def publish_gold(spark: SparkSession, silver_path: str, root: str, as_of=None) -> int | None:
    """Roll all of silver up into a new version of gold and switch to it; returns its number.

    Readers of gold see the version before until the new one is complete. When
    silver is missing or empty nothing is published.
    """
    use_utc(spark)
    silver = read_silver(spark, silver_path, missing_ok=True)
    if silver is None:
        log.warning("silver at %s is missing or empty; no gold published", silver_path)
        return None
    return gold_versions(spark, root).publish(daily_summary(silver, as_of))


def _gold_aggs():
    return gold_metrics()


def _finish(rolled: DataFrame, as_of) -> DataFrame:
    return stamp_processing_time(rolled, as_of).select(*GOLD_COLUMNS, "_rows")


def touched_days(load: DataFrame) -> DataFrame:
    """Distinct (estado, cidade, unidade_operacional, data_leitura) of a silver load."""
    return load.select("estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")).distinct()


def _null_safe_keys(left: DataFrame, right: DataFrame):
    cond = None
    for k in GOLD_KEYS:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _touched_states(touched: DataFrame):
    """A filter keeping rows of the touched states.

    With at most ``MAX_LISTED_STATES`` states it is a literal predicate on
    ``estado``, which Spark turns into a partition filter: only those state
    folders are listed and read. Otherwise it is a semi-join on the states.
    """
    rows = touched.select("estado").distinct().limit(MAX_LISTED_STATES + 1).collect()
    if len(rows) <= MAX_LISTED_STATES:
        values = [r.estado for r in rows]
        pred = F.col("estado").isin([v for v in values if v is not None])
        if None in values:
            pred = pred | F.col("estado").isNull()
        return lambda df: df.where(pred)
    states = touched.select("estado").distinct()
    return lambda df: df.join(states, df.estado.eqNullSafe(states.estado), "left_semi")


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str, load: DataFrame, as_of=None) -> LayerCounts:
    """Refresh gold after ``load`` was appended to silver.

    Only the unit-days the load touched are recomputed, from every silver row
    of those unit-days (earlier loads included); all other gold rows keep
    their values and stamps. Only the ``estado`` partitions holding a touched
    unit-day are rewritten, and silver is read only for those states. The
    result equals a full rebuild apart from the stamps of untouched rows.
    Where gold does not exist yet, all of it is built. Counts: ``read`` silver
    rows of touched days, ``written`` gold rows of the rewritten states.
    """
    use_utc(spark)
    old = read_gold(spark, gold_path, missing_ok=True)
    if old is None:
        return build_gold(spark, silver_path, gold_path, as_of)
    touched, touched_path = _stage(spark, touched_days(load), "gold-touched")
    n_touched = touched.count()
    if n_touched == 0:
        remove_own_folder(spark, touched_path)
        return LayerCounts(written=0)
    keys = F.broadcast(touched) if n_touched <= BROADCAST_MAX_KEYS else touched
    # estado is both a gold key and the first partition level of silver and gold
    in_states = _touched_states(touched)
    silver = in_states(read_silver(spark, silver_path))
    day = silver.withColumn("data_leitura", event_date())
    affected = day.join(keys, _null_safe_keys(day, keys), "left_semi").drop("data_leitura")
    recomputed = affected.groupBy(
        "estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")
    ).agg(*_gold_aggs(), F.count(F.lit(1)).alias("_rows"))
    old = in_states(old)
    kept = old.join(keys, _null_safe_keys(old, keys), "left_anti").withColumn("_rows", F.lit(0).cast("bigint"))
    recomputed = _finish(recomputed, as_of).unionByName(kept.select(*GOLD_COLUMNS, "_rows"))
    staged, stage_path = _stage(spark, recomputed, "gold-refresh")
    totals = staged.agg(F.count(F.lit(1)).alias("g"), F.sum("_rows").alias("s")).first()
    overwrite_gold_partitions(staged.select(*GOLD_COLUMNS), gold_path)
    remove_own_folder(spark, stage_path)
    remove_own_folder(spark, touched_path)
    return LayerCounts(read=int(totals.s or 0), written=int(totals.g))
