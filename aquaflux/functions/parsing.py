"""Parsing of the text fields producers write into typed values.

Every parser returns null for text it does not accept instead of failing the
job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant as producers write it: date, 'T', time, an optional fraction
# of up to six digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

# A finite decimal number written as text: optional sign, digits with an
# optional fraction, optional exponent. Excludes NaN, Infinity and hex forms.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """UTC instant of ISO-8601 text with 'Z' or an offset; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t))


def parse_measure(text: str | Column) -> Column:
    """Double of a finite decimal number written as text; null otherwise.

    A JSON number read as text and a quoted number both pass; 'n/a', empty
    text, NaN and values that overflow a double give null.
    """
    t = _col(text)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


# A number outside all strings of a JSON text, after whatever lies between it and the number before.
_JSON_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quote_json_numbers(text: str | Column) -> Column:
    """A JSON text whose numbers are strings, so that they are read as they are written.

    The JSON functions print a number anew: 12.50 becomes 12.5.
    """
    return F.regexp_replace(_col(text), _JSON_NUMBER, '$1"$2"')


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one JSON object; never null.

    The JSON functions stop reading at the end of the first value. Read as the
    only item of a list and as the only field of an object, text after that
    value shows: it adds an item or breaks one of the two.
    """
    t = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"o":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False)) & closed
