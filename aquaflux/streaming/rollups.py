"""Streaming rollups of arriving silver rows: daily gold and alert summary.

Both keep per-group aggregation buffers (exact decimal sums, counts, maxima)
in the state store, with no watermark: a row counts in its own day however
late it arrives. State grows with the number of groups (unit-days), not
with rows. After every micro-batch the whole current result replaces the
output folder, so the folder always holds the rollup of everything seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aquaflux.operators.rollups import event_date, gold_metrics, maintenance_alerts
from aquaflux.session import use_utc


def _replace_output(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


def _start(
    result: DataFrame, out_path: str, checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_replace_output(out_path))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_summary_stream(silver: DataFrame) -> DataFrame:
    """Streaming daily rollup per state, city, unit and UTC day (no stamp)."""
    return silver.groupBy(
        "estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")
    ).agg(*gold_metrics())


def start_daily_summary_stream(
    spark: SparkSession,
    silver: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the daily gold rollup of a stream of silver rows current in ``out_path``.

    By default it drains what is available and stops; ``processing_time``
    (for example ``"5 minutes"``) runs it continuously.
    """
    use_utc(spark)
    return _start(daily_summary_stream(silver), out_path, checkpoint, available_now, processing_time)


def start_alert_summary_stream(
    spark: SparkSession,
    silver: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the maintenance-alert summary of a stream of silver rows current in ``out_path``."""
    use_utc(spark)
    return _start(maintenance_alerts(silver), out_path, checkpoint, available_now, processing_time)
