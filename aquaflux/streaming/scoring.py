"""Streaming leak-risk scoring of arriving silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aquaflux.operators.profiles import ProfileModel, leak_risk
from aquaflux.session import use_utc


def start_risk_scoring_stream(
    spark: SparkSession,
    silver: DataFrame,
    model: ProfileModel,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score every arriving reading with ``model`` and append its leak-risk row.

    Scoring is a stateless projection with the centroids as literals; the
    Parquet file sink commits each micro-batch once, so restarts from the
    checkpoint neither lose nor repeat rows. ``processing_time`` runs it
    continuously instead of draining what is available and stopping.
    """
    use_utc(spark)
    writer = (
        leak_risk(silver, model)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)
