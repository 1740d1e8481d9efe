"""Event-level operators: flatten and type raw events, derive calendar
columns, stamp processing times, deduplicate by event id, encode back to JSON.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflux.functions.parsing import parse_event_time, parse_measure
from aquaflux.schemas import MEASURES
from aquaflux.sources.bronze import parse_messages

# Timestamp layout of encoded events: ISO-8601 UTC with microseconds.
ENCODED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 13-column events from raw all-text events.

    Text fields pass through unchanged (case, spaces and Unicode form kept);
    the five measures come out of ``leitura`` as doubles; ``timestamp``
    becomes the UTC instant ``timestamp_evento``. Text that does not parse
    gives null, never an error. Unknown fields are not carried.
    """
    return raw.select(
        *keep,
        "event_id",
        "hidrometro_id",
        "unidade_operacional",
        "cidade",
        "estado",
        parse_event_time("timestamp").alias("timestamp_evento"),
        *[parse_measure(F.col("leitura").getField(m)).alias(m) for m in MEASURES],
        "status_sistema",
        "operador_responsavel",
    )


def calendar_columns(ts: str | Column = "timestamp_evento") -> dict[str, Column]:
    """UTC year, two-digit month and two-digit day of an instant."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "ano": F.year(t),
        "mes": F.lpad(F.month(t).cast("string"), 2, "0"),
        "dia": F.lpad(F.dayofmonth(t).cast("string"), 2, "0"),
    }


def add_calendar(df: DataFrame, ts: str = "timestamp_evento") -> DataFrame:
    """Add ``ano``, ``mes`` and ``dia``; all null when the time is null."""
    return df.withColumns(calendar_columns(ts))


def _as_utc(as_of: dt.datetime | dt.date) -> dt.datetime:
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def run_timestamp(as_of: dt.datetime | dt.date | None = None) -> Column:
    """The run's timestamp: ``as_of`` if given, else the query start time.

    Either way one value for every row of the run.
    """
    return F.current_timestamp() if as_of is None else F.lit(_as_utc(as_of))


def run_date(as_of: dt.datetime | dt.date | None = None) -> Column:
    """The run's UTC date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    return F.lit(_as_utc(as_of).date())


def stamp_processing_date(df: DataFrame, as_of=None, column: str = "data_processamento") -> DataFrame:
    """Stamp silver rows with the run date."""
    return df.withColumn(column, run_date(as_of))


def stamp_processing_time(df: DataFrame, as_of=None, column: str = "data_processamento_gold") -> DataFrame:
    """Stamp gold rows with the run timestamp."""
    return df.withColumn(column, run_timestamp(as_of))


def deduplicate(
    df: DataFrame,
    key: str = "event_id",
    prefer: tuple[str, ...] = ("timestamp_evento",),
    count_as: str | None = None,
) -> DataFrame:
    """One row per key value; all null keys form one group.

    The survivor is a whole input row, chosen deterministically: the largest
    by the ``prefer`` columns (latest event time first), then by the other
    columns. Exact copies collapse. Runs as one aggregation with map-side
    partial aggregation, so redelivered copies and the null-key group are
    collapsed before the shuffle. ``count_as`` names an extra column with
    the number of input rows of each group.
    """
    others = [c for c in df.columns if c != key]
    order = [c for c in prefer if c in others] + [c for c in others if c not in prefer]
    aggs = [F.max(F.struct(*order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs).select(
        key, *[F.col("_row").getField(c).alias(c) for c in others], *([count_as] if count_as else [])
    )


def encode_events(df: DataFrame, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Encode typed events as the producers' nested JSON message ``value``.

    Null columns are written as JSON null; the time is ISO-8601 UTC with six
    fractional digits. Flattening the result gives the 13 columns back.
    """
    body = F.struct(
        "event_id",
        "hidrometro_id",
        "unidade_operacional",
        "cidade",
        "estado",
        F.date_format("timestamp_evento", ENCODED_TIME_FORMAT).alias("timestamp"),
        F.struct(*MEASURES).alias("leitura"),
        "status_sistema",
        "operador_responsavel",
    )
    return df.select(*keep, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose ``value`` gives no usable event, unchanged, with the first ``reason`` that applies.

    ``not_json``: not one JSON object. ``no_event_id``: the id is missing or
    null. ``no_event_time``: the time is missing, null or not a valid instant.
    """
    parsed = parse_messages(messages, keep=tuple(messages.columns), flag="_object")
    reason = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("event_id").isNull(), F.lit("no_event_id"))
        .when(parse_event_time("timestamp").isNull(), F.lit("no_event_time"))
    )
    return parsed.select(*messages.columns, reason.alias("reason")).where("reason IS NOT NULL")
