"""Series of meters that skip days, on small rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aquaflux.operators.network import (
    alert_episodes, concurrent_alerts, daily_volume, flow_forecast, night_flow, peer_offsets, pressure_drops, reporting_gaps)

UTC = dt.timezone.utc


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def silver(spark, rows):
    return spark.createDataFrame(
        rows, "hidrometro_id string, timestamp_evento timestamp, pressao_psi double, vazao_lps double, unidade_operacional string")


def test_gap_and_drop_span_several_empty_days(spark):
    rows = [
        ("a", at(1, 23, 59), 60.0, 1.0, "u"), ("a", at(6, 0, 1), 39.0, 1.0, "u"), ("a", at(6, 0, 1), 41.0, 1.0, "u"),
        ("a", at(6, 2), 19.0, 1.0, "u"), ("a", dt.datetime(1970, 1, 1, tzinfo=UTC), 99.0, 1.0, "u"), ("a", None, 99.0, 1.0, "u"),
        ("b", None, 50.0, 1.0, "u"), (None, at(2), 50.0, 1.0, "u"),
    ]
    gaps = {r["hidrometro_id"]: r for r in reporting_gaps(silver(spark, rows)).collect()}
    assert set(gaps) == {"a", "b"}
    assert gaps["a"]["readings"] == 4 and gaps["a"]["longest_gap_s"] == (at(6, 0, 1) - at(1, 23, 59)).total_seconds()
    assert gaps["b"]["readings"] == 0 and gaps["b"]["gap_end"] is None and gaps["b"]["last_reading"] is None
    drops = pressure_drops(silver(spark, rows)).collect()
    assert [(r["pressao_psi"], r["previous_psi"], r["drop_psi"]) for r in drops] == [(39.0, 60.0, 21.0)]


def test_night_baseline_is_the_calendar_week_before(spark):
    rows = [("a", at(d, 6), 50.0, flow, "u") for d, flow in ((1, 10.0), (2, 20.0), (9, 40.0), (17, 5.0))]
    found = {r["data_leitura"].day: r for r in night_flow(silver(spark, rows)).collect()}
    assert found[9]["baseline_lps"] == 20.0 and found[9]["ratio"] == 2.0
    assert found[1]["baseline_lps"] is None and found[17]["baseline_lps"] is None


def test_alert_episodes_over_several_days(spark):
    # made-up readings of two meters: day of May, hour, status
    rows = [("a", 1, 22, "NORMAL"), ("a", 1, 23, "ALERTA_VAZAO"), ("a", 2, 1, "normal"), ("a", 4, 5, "ALERTA_VAZAO"), ("a", 6, 0, "NORMAL"),
            ("a", 6, 1, "ALERTA_VAZAO"), ("a", 6, 1, "NORMAL"), ("a", 6, 2, None), ("a", 6, 3, "NORMAL"), ("a", 9, 0, "X"), ("a", 10, 0, "X"),
            ("b", 3, 0, "X"), (None, 3, 0, "X"), ("b", None, None, "X")]
    time = lambda day, hour: day and dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(m, time(d, h), s) for m, d, h, s in rows * 2], "hidrometro_id string, timestamp_evento timestamp, status_sistema string")
    got = {(r.hidrometro_id, r.started.day, r.started.hour, r.last_alert.day, r.alert_readings, r.recovered and (r.recovered.day, r.recovered.hour))
           for r in alert_episodes(df).collect()}
    assert got == {("a", 1, 23, 4, 3, (6, 0)), ("a", 6, 1, 6, 1, (6, 3)), ("a", 9, 0, 10, 2, None), ("b", 3, 0, 3, 1, None)}


def test_volume_is_cut_at_midnight_and_long_silences_are_unmeasured(spark):
    # flow rises evenly from 0 to 40 l/s over 40 hours: 20 hours on the first day, 20 on the next
    rows = [("a", at(1, 4), 0.0, 0.0, "u"), ("a", at(2, 20), 0.0, 40.0, "u"), ("a", at(2, 20), 0.0, 50.0, "u"),
            ("a", at(5, 0), 0.0, 40.0, "u"), ("a", at(5, 1), 0.0, 40.0, "u"), ("a", at(5, 2), 0.0, None, "u"),
            ("a", at(5, 3), 0.0, float("nan"), "u"), ("b", at(1), 0.0, 9.0, "u"), (None, at(1), 0.0, 9.0, "u"), ("b", None, 0.0, 9.0, "u")]
    got = {(r.hidrometro_id, r.data_leitura.day): (r.measured_s, r.volume_m3) for r in daily_volume(silver(spark, rows * 2)).collect()}
    assert set(got) == {("a", 1), ("a", 2), ("a", 5)}
    assert got["a", 1] == (72_000.0, pytest.approx(72_000 * 10 / 1000)) and got["a", 2] == (72_000.0, pytest.approx(72_000 * 30 / 1000))
    assert got["a", 5] == (3_600.0, pytest.approx(144.0))
    assert daily_volume(silver(spark, [])).count() == 0


def test_most_meters_in_alert_at_once(spark):
    # made-up readings: meter, time, status, unit
    rows = [("a", at(1, 10), "X", "u"), ("a", at(1, 12), "X", "u"), ("a", at(1, 14), "NORMAL", "u"),
            ("b", at(1, 14), "X", "u"),  # a has just recovered
            ("c", at(1, 20), "X", "u"), ("c", at(1, 20), "X", None), ("c", at(1, 20), "NORMAL", "v"),
            ("d", at(1, 1), None, "u"), (None, at(1, 20), "X", "u"), ("d", None, "X", "u")]
    df = spark.createDataFrame(rows * 2, "hidrometro_id string, timestamp_evento timestamp, status_sistema string, unidade_operacional string")
    got = {(r.unidade_operacional, r.data_leitura.day): (r.peak_meters, r.peak_start.astimezone(UTC).hour) for r in concurrent_alerts(df).collect()}
    assert got == {("u", 1): (2, 20), ("u", 2): (2, 0), (None, 1): (1, 20), (None, 2): (1, 0)}


def measured(spark, rows):
    """Rows of meter, time and flow; the other measures are null."""
    df = spark.createDataFrame([(*r, "u", r[1] and r[1].date()) for r in rows],
                               "hidrometro_id string, timestamp_evento timestamp, vazao_lps double, unidade_operacional string, data_processamento date")
    return df.selectExpr("*", *[f"CAST(NULL AS double) AS {m}" for m in ("pressao_psi", "ph_agua", "turbidez_unt", "cloro_residual_mg_l")])


def test_offset_from_the_other_meters(spark):
    flows = {"a": 10.0, "b": 12.0, "c": 19.0}
    rows = [(m, at(d, h), f + h) for m, f in flows.items() for d in (1, 2) for h in (0, 1, 2)]
    rows += [("a", at(3), 10.0), ("b", at(3), 99.0), ("a", at(1), float("inf")), ("a", None, 5.0)]  # two meters only on the third day
    got = {r.hidrometro_id: (r.medida, r.days, r.typical_offset) for r in peer_offsets(measured(spark, rows)).collect()}
    assert got == {"a": ("vazao_lps", 2, -2.0), "b": ("vazao_lps", 2, 0.0), "c": ("vazao_lps", 2, 7.0)}


def test_forecast_uses_known_readings_alone(spark):
    rows = [("a", at(d), float(d)) for d in (10, 11, 12)] + [("a", at(20), 500.0), ("a", at(11), None)]
    late = measured(spark, [("a", at(12, 5), 900.0)]).withColumn("data_processamento", F.lit(dt.date(2025, 3, 15)))
    got = flow_forecast(measured(spark, rows).union(late), dt.date(2025, 3, 15)).collect()
    assert sorted(r.data_leitura.day for r in got) == list(range(15, 22)) and {r.forecast_lps for r in got} == {11.0}
