"""DuckDB expressions that state, in plain SQL, what the reports compute.

The reports keep their statement in SQL beside their code; these helpers
spell the shared pieces once: exact rounding of means and percentages, the
alert rule, and the flattening of a JSON message body.
"""

from __future__ import annotations

from aquaflux.functions.parsing import DECIMAL_PATTERN, ISO_INSTANT_PATTERN
from aquaflux.schemas import MEASURES


def rounded_mean(col: str) -> str:
    """Mean of non-null values rounded half away from zero to 2 places, exactly."""
    s = f"sum(round({col} * 1000000)::HUGEINT)"
    n = f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) / 100 END)"
    )


def rounded_pct(part: str, whole: str) -> str:
    """part / whole x 100 rounded half away from zero to 2 places; null when whole is 0."""
    return f"(CASE WHEN {whole} > 0 THEN ({part} * 20000 + {whole}) // ({whole} * 2) / 100 END)"


def is_alert(status: str = "status_sistema") -> str:
    """Non-null status that is not exactly 'NORMAL'."""
    return f"({status} IS NOT NULL AND {status} <> 'NORMAL')"


def is_object(value: str = "value") -> str:
    """The body is one JSON object (false, not an error, for malformed text)."""
    return f"(CASE WHEN json_valid({value}) THEN json_type({value}) = 'OBJECT' ELSE false END)"


def object_or_null(value: str = "value") -> str:
    """The body when it is one JSON object, else null."""
    return f"(CASE WHEN json_valid({value}) THEN CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END END)"


def text_field(value: str, path: str) -> str:
    """A JSON string, or a JSON number's text; null otherwise."""
    v = object_or_null(value)
    return (
        f"(CASE WHEN json_type({v}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN json_extract_string({v}, '{path}') END)"
    )


def measure_field(value: str, measure: str) -> str:
    """A measure as a double: a JSON number or a string holding a finite decimal."""
    t = text_field(value, f"$.leitura.{measure}")
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END)"


def time_field(value: str) -> str:
    """The event time as an instant; null for any other text."""
    t = text_field(value, "$.timestamp")
    return f"(CASE WHEN regexp_full_match({t}, '{ISO_INSTANT_PATTERN[1:-1]}') THEN TRY_CAST({t} AS TIMESTAMPTZ) END)"


def flattened(value: str = "value") -> str:
    """Select list of the 13 typed event columns of a JSON body."""
    cols = [
        f"{text_field(value, '$.event_id')} AS event_id",
        f"{text_field(value, '$.hidrometro_id')} AS hidrometro_id",
        f"{text_field(value, '$.unidade_operacional')} AS unidade_operacional",
        f"{text_field(value, '$.cidade')} AS cidade",
        f"{text_field(value, '$.estado')} AS estado",
        f"{time_field(value)} AS timestamp_evento",
        *[f"{measure_field(value, m)} AS {m}" for m in MEASURES],
        f"{text_field(value, '$.status_sistema')} AS status_sistema",
        f"{text_field(value, '$.operador_responsavel')} AS operador_responsavel",
    ]
    return ",\n  ".join(cols)
