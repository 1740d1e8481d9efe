"""Bronze: landed broker messages, one JSON event per line of a file.

Bronze is read line by line with a declared all-text schema, so a quoted number,
a bare number as it is written and a missing field all survive the read and are
typed later; a line that is not one JSON object, a blank one included, becomes a
row of nulls instead of failing the job. Files, tables and streams of messages
go through the same parser.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflux.functions.parsing import is_json_object, quote_json_numbers
from aquaflux.schemas import RAW_EVENT_SCHEMA, RAW_FIELDS


def read_bronze(
    spark: SparkSession,
    path: str,
    recursive: bool = True,
    modified_after: dt.datetime | None = None,
    schema: T.StructType | None = RAW_EVENT_SCHEMA,
) -> DataFrame:
    """Read bronze lines as raw all-text events.

    ``recursive=True`` reads every file below ``path`` at any depth, whatever
    its extension ('.json' files of batch loads and '.txt' files of the
    streaming sink alike). ``recursive=False`` reads only the '*.json' files
    directly under ``path``. ``modified_after`` skips files last modified
    before that instant, so a daily load can read only what landed since
    the previous one. One row per line; columns are the raw event fields,
    ``leitura`` a struct of the five measure texts. ``schema=None`` reads
    with the schema Spark infers from the lines instead (an extra pass over
    the data, and types that follow whatever the lines hold).
    """
    if schema is None:
        inferred = spark.read.option("recursiveFileLookup", str(recursive).lower())
        return inferred.json(path if recursive else path.rstrip("/") + "/*.json")
    if schema != RAW_EVENT_SCHEMA:
        raise ValueError("read_bronze declares the all-text event schema; pass None to infer instead")
    reader = spark.read.option("lineSep", "\n")
    if modified_after is not None:
        reader = reader.option("modifiedAfter", _local_time_text(spark, modified_after))
    if recursive:
        lines = reader.option("recursiveFileLookup", "true").text(path)
    else:
        lines = reader.text(path.rstrip("/") + "/*.json")
    return parse_messages(lines)


def _local_time_text(spark: SparkSession, instant: dt.datetime) -> str:
    """An instant as the session-local 'YYYY-MM-DDTHH:mm:ss' text file options expect."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return instant.astimezone(ZoneInfo(zone)).strftime("%Y-%m-%dT%H:%M:%S")


def bronze_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming source of the bronze lines of every file under ``path``.

    The stream's checkpoint remembers which files were read, so a load that
    consumes it (``start_silver_stream``) reads each landed file once: run
    daily with the available-now trigger, it touches only the files landed
    since the previous run instead of all of bronze. One row per line, in
    the ``value`` column.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def parse_messages(
    messages: DataFrame,
    value: str = "value",
    keep: tuple[str, ...] = (),
    flag: str | None = None,
) -> DataFrame:
    """Parse a column of JSON message bodies into raw all-text events.

    Works on any DataFrame of message bodies, batch or streaming (a broker
    topic, a table of landed lines). Columns named in ``keep`` are passed
    through in front of the event fields; ``flag`` names an extra boolean
    column that is true when the body is one JSON object.
    """
    parsed = F.from_json(quote_json_numbers(value), RAW_EVENT_SCHEMA)
    df = messages.select(*keep, parsed.alias("_m"), F.col(value).alias("_v"))
    df = df.withColumn("_ok", F.col("_m").isNotNull() & is_json_object(F.col("_v")))
    out = [F.when(F.col("_ok"), F.col(f"_m.{c}")).alias(c) for c in RAW_FIELDS]
    return df.select(*keep, *out, *([F.col("_ok").alias(flag)] if flag else []))


def infer_bronze_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema Spark infers from the bronze lines themselves (one pass over the data)."""
    return spark.read.option("recursiveFileLookup", "true").json(path).schema
