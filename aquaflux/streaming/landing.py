"""Bronze landing: broker message bodies written unchanged as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def land_bronze(
    stream: DataFrame,
    bronze_path: str,
    checkpoint: str,
    value: str = "value",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing every delivered message body as one line of a text file.

    ``stream`` is any streaming DataFrame with a text ``value`` column (a
    broker topic, a folder of landed batches). Bodies are written byte for
    byte, malformed ones included; redeliveries each land. The file sink
    commits each micro-batch once through its metadata log, so a restart
    from ``checkpoint`` neither loses nor repeats a line. Give the sink a
    folder of its own: batch readers of that folder see only committed files.
    """
    writer = (
        stream.select(stream[value].cast("string").alias("value"))
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze_path)
