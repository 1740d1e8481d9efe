"""The daily full refresh of the lakehouse in one Spark application."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aquaflux.plans.gold_jobs import build_gold
from aquaflux.plans.model_jobs import refresh_model
from aquaflux.plans.silver_jobs import load_silver
from aquaflux.schemas import MODEL_NAME, SILVER_PARTITIONS, SILVER_SCHEMA
from aquaflux.session import use_utc
from aquaflux.sources.catalog import SILVER_TABLE, VIEW_NAMES, create_views, register_layers, register_table
from aquaflux.sources.layers import LayerCounts
from aquaflux.sources.model_store import model_path


@dataclass
class LakehousePaths:
    """Storage roots of one lakehouse."""

    bronze: str
    silver: str
    gold: str
    models: str


@dataclass
class RefreshReport:
    """What a refresh did."""

    silver: LayerCounts = field(default_factory=LayerCounts)
    gold: LayerCounts = field(default_factory=LayerCounts)
    clusters: dict[int, int] = field(default_factory=dict)


def register(spark: SparkSession, paths: LakehousePaths, model: str = MODEL_NAME) -> dict[str, str]:
    """Register tables and views over the files as they are; loads and builds nothing.

    Run it after any load: partitions written since the last registration
    become visible, and later sessions of the same catalog can query the
    tables and the four views. Registering again changes nothing. Returns the
    views' names.
    """
    use_utc(spark)
    register_layers(spark, paths.silver, paths.gold, model_path(paths.models, model))
    return create_views(spark)


def refresh(
    spark: SparkSession,
    paths: LakehousePaths,
    as_of_date: dt.date | None = None,
    as_of_time: dt.datetime | None = None,
    k: int = 3,
) -> tuple[DataFrame, RefreshReport]:
    """Load new bronze events into silver, rebuild gold, retrain the model,
    register both tables and the four views, and answer the KPI view.

    Rerunning with the same bronze appends nothing and gives the same answer.
    """
    use_utc(spark)
    report = RefreshReport()
    _, report.silver = load_silver(spark, paths.bronze, paths.silver, "new_only", as_of_date)
    register_table(spark, SILVER_TABLE, paths.silver, SILVER_SCHEMA, SILVER_PARTITIONS)
    report.gold = build_gold(spark, paths.silver, paths.gold, as_of_time)
    model = refresh_model(spark, spark.table(SILVER_TABLE), paths.models, k=k, trained_at=as_of_time)
    report.clusters = dict(model.sizes)
    register(spark, paths)
    return spark.sql(f"SELECT * FROM {VIEW_NAMES['kpi']}"), report
