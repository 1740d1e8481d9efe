"""Parsing, alert and rounding rules on hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aquaflux.functions import alert_flag, parse_event_time, parse_measure, rounded_mean, rounded_pct
from aquaflux.functions.parsing import is_json_object
from aquaflux.operators.events import add_calendar, deduplicate
from aquaflux.sources.bronze import parse_messages

UTC = dt.timezone.utc


def one_col(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_event_time_formats(spark):
    got = one_col(
        spark,
        [
            "2025-03-01T21:30:00-03:00",
            "2025-03-01T10:00:00Z",
            "2025-03-01T10:00:00.123456+00:00",
            "2025-03-01T10:00:00.5Z",
            "bad",
            "",
            "01/03/2025 10:00",
            "2025-03-01 10:00:00",
            "2025-03-01T10:00:00",
            "2025-02-30T10:00:00Z",
            None,
        ],
        parse_event_time,
    )
    assert got[0] == dt.datetime(2025, 3, 2, 0, 30)
    assert got[1] == dt.datetime(2025, 3, 1, 10, 0)
    assert got[2] == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert got[3] == dt.datetime(2025, 3, 1, 10, 0, 0, 500000)
    assert got[4:] == [None] * 7


def test_measure_texts(spark):
    got = one_col(spark, ["12.5", "7", "1e3", "-1.0", "n/a", "", "NaN", "Infinity", "1e400", " 3", None], parse_measure)
    assert got == [12.5, 7.0, 1000.0, -1.0, None, None, None, None, None, None, None]


def test_alert_rule(spark):
    got = one_col(spark, ["NORMAL", "normal", "Normal ", "ALERTA_VAZAO", None], alert_flag)
    assert got == [False, True, True, True, False]


def test_rounded_mean_is_exact_at_ties(spark):
    # 1.00 and 1.01 average to 1.005 exactly: half away from zero gives 1.01
    df = spark.createDataFrame([(1, 1.0), (1, 1.01), (2, -1.0), (2, -1.01), (3, None)], "g int, v double")
    got = dict(df.groupBy("g").agg(rounded_mean("v").alias("m")).collect())
    assert got == {1: 1.01, 2: -1.01, 3: None}


def test_rounded_mean_counts_values_of_any_size(spark):
    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "s double").agg(rounded_mean("s")).first()[0]

    assert mean(1e12, 2.0, None) == 500000000001.0
    assert math.isnan(mean(float("nan"), 2.0)) and mean(float("inf"), 2.0) == float("inf")


@pytest.mark.parametrize("text,one_object", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} ', True), ("{}", True), ("", False), (None, False), ("5", False),
    ('{"a":1} junk', False), ('[{"a":1}]', False), ('{"a":1},{"b":2}', False), ('{"a":1}{"b":2}', False),
    ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1', False)])
def test_only_one_whole_json_object_counts(spark, text, one_object):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(is_json_object("value")).first()[0] is one_object
    assert parse_messages(df, flag="ok").select("ok").first()[0] is one_object


def test_rounded_pct(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (2, 1), (1, 8), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(rounded_pct("a", "b")).collect()]
    assert got == [33.33, None, 200.0, 12.5, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3))),), (None,)], "t timestamp")
    got = add_calendar(df, "t").select("ano", "mes", "dia").collect()
    assert tuple(got[0]) == (2025, "04", "01")
    assert tuple(got[1]) == (None, None, None)


def test_deduplicate_keeps_one_whole_row_per_key(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 31, 10), 10.0),
        ("a", dt.datetime(2024, 1, 31, 11), 1.0),
        ("b", None, 3.0),
        ("b", None, 3.0),
        (None, dt.datetime(2024, 2, 2, 1), 8.0),
        (None, dt.datetime(2024, 2, 2, 2), 9.0),
    ]
    df = spark.createDataFrame(rows, "event_id string, timestamp_evento timestamp, v double")
    out = sorted(deduplicate(df).collect(), key=lambda r: (r.event_id is None, r.event_id or ""))
    assert [tuple(r) for r in out] == [
        ("a", dt.datetime(2024, 1, 31, 11), 1.0),
        ("b", None, 3.0),
        (None, dt.datetime(2024, 2, 2, 2), 9.0),
    ]
    again = deduplicate(deduplicate(df.repartition(3)))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize(
    "distance,band",
    [(0.0, "OPERACAO_NORMAL"), (1.5, "OPERACAO_NORMAL"), (1.501, "RISCO_MODERADO"), (2.5, "RISCO_MODERADO"), (2.501, "RISCO_CRITICO_ANOMALIA")],
)
def test_risk_band_thresholds(spark, distance, band):
    from aquaflux.operators.profiles import risk_band

    df = spark.createDataFrame([(distance,)], "d double")
    assert df.select(risk_band(F.col("d"))).first()[0] == band
