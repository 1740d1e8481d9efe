"""Invariants across operators, on the given tables and on made-up rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aquaflux.operators.events import deduplicate, encode_events, flatten_events
from aquaflux.operators.profiles import score
from aquaflux.operators.rollups import daily_summary, maintenance_alerts, unit_alert_rate
from aquaflux.plans.tables import readings, stored_model
from aquaflux.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from aquaflux.sources.bronze import parse_messages
from tests.conftest import rows_of, tables

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_is_idempotent_and_independent_of_partitioning(spark, scale):
    silver = readings(spark, tables(scale)).select(*EVENT_COLUMNS)
    once = rows_of(deduplicate(silver).collect())
    assert rows_of(deduplicate(deduplicate(silver)).collect()) == once
    assert rows_of(deduplicate(silver.repartition(7, "cidade")).collect()) == once
    assert len({r[0] for r in once}) == len(once)


@pytest.mark.parametrize("scale", SCALES)
def test_gold_adds_up_to_silver(spark, scale):
    silver = readings(spark, tables(scale))
    gold = daily_summary(silver).agg(F.sum("total_leituras"), F.sum("total_alertas_anomalia")).first()
    ids = silver.where(F.col("event_id").isNotNull()).count()
    alerts = maintenance_alerts(silver).agg(F.sum("quantidade_ocorrencias")).first()[0]
    per_unit = unit_alert_rate(silver).agg(F.sum("total_alertas_anomalia")).first()[0]
    assert gold[0] == ids
    assert gold[1] == alerts == per_unit


@pytest.mark.parametrize("scale", SCALES)
def test_scoring_keeps_every_row(spark, scale):
    silver = readings(spark, tables(scale))
    scored = score(silver, stored_model(spark, tables(scale)))
    assert scored.count() == silver.count()
    assert scored.where(F.col("score_anomalia_distancia").isNull() | (F.col("distance") < 0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_encoding_round_trips_silver_events(spark, scale):
    events = readings(spark, tables(scale)).select(*EVENT_COLUMNS)
    back = flatten_events(parse_messages(encode_events(events, keep=())))
    assert rows_of(back.collect()) == rows_of(events.collect())


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
measure = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64, min_value=-1e9, max_value=1e9))
instant = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.replace(tzinfo=dt.timezone.utc)),
)
event = st.tuples(text, text, text, text, text, instant, measure, measure, measure, measure, measure, text, text)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=20))
def test_any_event_round_trips_through_json(spark, rows):
    # made-up events: arbitrary text, instants and finite measures
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = flatten_events(parse_messages(encode_events(df, keep=())))
    assert rows_of(back.collect()) == rows_of(df.collect())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-100000, max_value=100000)), min_size=1, max_size=30))
def test_rounded_mean_matches_exact_decimal_arithmetic(spark, cents):
    from decimal import ROUND_HALF_UP, Decimal

    from aquaflux.functions.metrics import rounded_mean, rounded_pct

    values = [None if c is None else c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    kept = [Decimal(c) / 100 for c in cents if c is not None]
    want = None if not kept else float((sum(kept) / len(kept)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert df.agg(rounded_mean("v")).first()[0] == want
    part, whole = sum(1 for c in cents if c is not None and c < 0), len(cents)
    pct = spark.createDataFrame([(part, whole)], "a long, b long").select(rounded_pct("a", "b")).first()[0]
    assert pct == float((Decimal(part) * 100 / whole).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
