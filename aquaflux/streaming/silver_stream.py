"""Streaming bronze -> silver: each event id appended to silver once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aquaflux.operators.events import add_calendar, deduplicate, flatten_events, stamp_processing_date
from aquaflux.plans.silver_jobs import drop_known_ids
from aquaflux.schemas import EVENT_COLUMNS, SILVER_COLUMNS
from aquaflux.session import remove_own_folder, use_utc, work_dir
from aquaflux.sources.bronze import parse_messages
from aquaflux.sources.layers import read_silver, write_silver


def _append_new_events(spark: SparkSession, silver_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = deduplicate(batch.select(*EVENT_COLUMNS))
        stage = work_dir(spark, f"silver-stream-batch-{batch_id}")
        events.write.parquet(stage)
        staged = spark.read.schema(events.schema).parquet(stage)
        n = staged.count()
        if n == 0:
            remove_own_folder(spark, stage)
            return
        silver = read_silver(spark, silver_path, missing_ok=True)
        new = staged if silver is None else drop_known_ids(spark, staged, silver, n)
        # silver's files are listed when this write is planned, so the rows
        # appended are exactly those missing from silver before the batch
        write_silver(add_calendar(stamp_processing_date(new)).select(*SILVER_COLUMNS), silver_path)
        remove_own_folder(spark, stage)

    return handle


def start_silver_stream(
    spark: SparkSession,
    messages: DataFrame,
    silver_path: str,
    checkpoint: str,
    value: str = "value",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading a stream of message bodies into silver.

    Each micro-batch is flattened, deduplicated by event id, cleared of ids
    silver already holds (null matching null) and appended partitioned by
    estado, ano, mes, stamped with the batch's UTC date. A batch replayed
    after a failure finds its ids already in silver, so every id is
    appended at most once across batches and restarts; late events are
    loaded like any other. ``processing_time`` (for example ``"5 minutes"``)
    runs it continuously instead of draining what is available and stopping.
    """
    use_utc(spark)
    events = flatten_events(parse_messages(messages, value=value))
    writer = events.writeStream.foreachBatch(_append_new_events(spark, silver_path)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
