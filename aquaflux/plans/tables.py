"""Access to the folder of tables the reports read: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquaflux.operators.profiles import ProfileModel
from aquaflux.schemas import GOLD_COLUMNS, MESSAGE_SCHEMA, SILVER_COLUMNS
from aquaflux.session import use_utc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed broker messages: message_id, publish_time, landing_path, value."""
    return table(spark, tables_dir, "meter_messages").select(*MESSAGE_SCHEMA.fieldNames())


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver readings with their 17 columns."""
    return table(spark, tables_dir, "meter_readings").select(*SILVER_COLUMNS)


def daily_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily gold summary with its 14 columns."""
    return table(spark, tables_dir, "unit_daily_summary").select(*GOLD_COLUMNS)


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile model in table form."""
    return table(spark, tables_dir, "risk_model")


def stored_model(spark: SparkSession, tables_dir: str) -> ProfileModel:
    """The stored profile model, ready for scoring."""
    return ProfileModel.from_frame(model_frame(spark, tables_dir))
