"""Training and storing the operating-profile model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aquaflux.operators.profiles import ProfileModel, train_kmeans
from aquaflux.schemas import MEASURES, MODEL_NAME
from aquaflux.session import use_utc
from aquaflux.sources.catalog import MODEL_TABLE, refresh_partitions, register_leak_risk_view
from aquaflux.sources.model_store import load_model, save_model


def refresh_model(
    spark: SparkSession,
    silver: DataFrame,
    store: str,
    k: int = 3,
    name: str = MODEL_NAME,
    trained_at: dt.datetime | None = None,
) -> ProfileModel:
    """Retrain the profiles on all of silver, store them replacing the model
    of that name, and re-register the leak-risk view with the stored model."""
    use_utc(spark)
    stamp = trained_at or dt.datetime.now(dt.timezone.utc)
    model = train_kmeans(silver.select(*MEASURES), k=k, name=name, trained_at=stamp)
    save_model(spark, model, store, name)
    if spark.catalog.tableExists(MODEL_TABLE):
        refresh_partitions(spark, MODEL_TABLE, partitioned=False)
    stored = load_model(spark, store, name)
    stored.sizes = dict(model.sizes)
    register_leak_risk_view(spark, silver, stored)
    return stored
