"""Model store: profile models kept as small Parquet tables, one per name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from aquaflux.operators.profiles import ProfileModel
from aquaflux.schemas import MODEL_COLUMNS, MODEL_SCHEMA


def model_path(store: str, name: str) -> str:
    """The folder of a stored model."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(f"invalid model name: {name!r}")
    return f"{store.rstrip('/')}/{name}"


def save_model(spark: SparkSession, model: ProfileModel | DataFrame, store: str, name: str | None = None) -> str:
    """Store a model under its name, replacing the earlier model of that name wholly."""
    df = model.to_frame(spark) if isinstance(model, ProfileModel) else model.select(*MODEL_COLUMNS)
    if name is None:
        name = model.name if isinstance(model, ProfileModel) else df.select("model_name").first()[0]
    path = model_path(store, name)
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_model_frame(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The stored model of that name, in table form."""
    return spark.read.schema(MODEL_SCHEMA).parquet(model_path(store, name)).select(*MODEL_COLUMNS)


def load_model(spark: SparkSession, store: str, name: str) -> ProfileModel:
    """The stored model of that name, ready for scoring."""
    return ProfileModel.from_frame(load_model_frame(spark, store, name))
