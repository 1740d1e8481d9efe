"""Rollups of silver readings: the daily gold summary, the KPI and alert
views, and the per-unit, per-meter and per-state summaries built on them.

All are single aggregations with map-side partial aggregation: one shuffle of
partial buffers per rollup, whatever the size of silver or the skew of a hot
meter or unit, since each task pre-aggregates its rows before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflux.functions.metrics import alert_flag, count_alerts, rounded_mean, rounded_pct
from aquaflux.operators.events import stamp_processing_time
from aquaflux.schemas import GOLD_COLUMNS, NORMAL_STATUS


def event_date(ts: str = "timestamp_evento") -> Column:
    """UTC calendar day of the event time (null for a null time)."""
    return F.to_date(F.col(ts))


def gold_metrics() -> list[Column]:
    """The nine daily metrics of gold, in gold's column order."""
    return [
        F.count("event_id").alias("total_leituras"),
        rounded_mean("vazao_lps").alias("avg_vazao_lps"),
        F.round(F.max("vazao_lps"), 2).alias("max_vazao_lps"),
        rounded_mean("pressao_psi").alias("avg_pressao_psi"),
        F.round(F.max("pressao_psi"), 2).alias("max_pressao_psi"),
        rounded_mean("ph_agua").alias("avg_ph_agua"),
        rounded_mean("turbidez_unt").alias("avg_turbidez_unt"),
        rounded_mean("cloro_residual_mg_l").alias("avg_cloro_residual"),
        count_alerts().alias("total_alertas_anomalia"),
    ]


def daily_summary(silver: DataFrame, as_of=None) -> DataFrame:
    """Gold: one row per state, city, unit and UTC day of all silver rows.

    Null keys form their own groups and text is compared as stored.
    ``total_leituras`` counts non-null event ids; means and maxima are
    rounded to 2 places; ``total_alertas_anomalia`` counts alert statuses.
    """
    rolled = silver.groupBy(
        "estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")
    ).agg(*gold_metrics())
    return stamp_processing_time(rolled, as_of).select(*GOLD_COLUMNS)


def alerts(df: DataFrame, normal: str = NORMAL_STATUS) -> DataFrame:
    """Rows in an alert status; null status is not an alert."""
    return df.where(alert_flag("status_sistema", normal))


def telemetry_detail(silver: DataFrame) -> DataFrame:
    """Detail view: every reading with its measures, status, operator and UTC day."""
    return silver.select(
        "hidrometro_id",
        "unidade_operacional",
        "cidade",
        "timestamp_evento",
        "vazao_lps",
        "pressao_psi",
        "ph_agua",
        "turbidez_unt",
        "cloro_residual_mg_l",
        "status_sistema",
        "operador_responsavel",
        event_date().alias("data_evento"),
    )


KPI_COLUMNS = (
    "cidade",
    "unidade_operacional",
    "data_leitura",
    "total_leituras",
    "avg_vazao_lps",
    "max_vazao_lps",
    "avg_pressao_psi",
    "avg_ph_agua",
    "avg_turbidez_unt",
    "avg_cloro_residual",
    "total_alertas_anomalia",
)


def quality_kpis(gold: DataFrame) -> DataFrame:
    """KPI view over gold: gold columns without ``estado`` plus the alert percentage.

    One row per gold row, not re-aggregated, so rows may repeat. The
    percentage is null when there are no readings and may pass 100.
    """
    return gold.select(
        *KPI_COLUMNS, rounded_pct("total_alertas_anomalia", "total_leituras").alias("pct_anomalias")
    )


def maintenance_alerts(silver: DataFrame) -> DataFrame:
    """Alert view: per unit, city and alert status over all time.

    Occurrences count every alert row; means are of non-null values rounded
    to 2 places; ``ultima_ocorrencia`` is the latest event time.
    """
    return (
        alerts(silver)
        .groupBy("unidade_operacional", "cidade", "status_sistema")
        .agg(
            F.count(F.lit(1)).alias("quantidade_ocorrencias"),
            rounded_mean("pressao_psi").alias("pressao_media_psi"),
            rounded_mean("vazao_lps").alias("vazao_media_lps"),
            F.max("timestamp_evento").alias("ultima_ocorrencia"),
        )
    )


def kpis_from_readings(silver: DataFrame) -> DataFrame:
    """Silver straight to the KPI view: the daily rollup, then KPI columns."""
    return quality_kpis(daily_summary(silver))


def unit_alert_rate(silver: DataFrame) -> DataFrame:
    """Per unit and city over all time: readings, mean flow, alerts and alert percentage."""
    return (
        silver.groupBy("unidade_operacional", "cidade")
        .agg(
            F.count("event_id").alias("total_leituras"),
            rounded_mean("vazao_lps").alias("avg_vazao_lps"),
            count_alerts().alias("total_alertas_anomalia"),
        )
        .withColumn("pct_anomalias", rounded_pct("total_alertas_anomalia", "total_leituras"))
    )


def meter_daily_summary(silver: DataFrame) -> DataFrame:
    """Per meter and UTC day: readings, mean and peak flow, mean pressure, alerts.

    The hot meter's rows are pre-aggregated in every task before the shuffle,
    so its group costs one partial buffer per task, not a skewed partition.
    """
    return silver.groupBy("hidrometro_id", event_date().alias("data_leitura")).agg(
        F.count("event_id").alias("total_leituras"),
        rounded_mean("vazao_lps").alias("avg_vazao_lps"),
        F.round(F.max("vazao_lps"), 2).alias("max_vazao_lps"),
        rounded_mean("pressao_psi").alias("avg_pressao_psi"),
        count_alerts().alias("total_alertas_anomalia"),
    )


def state_daily_summary(silver: DataFrame) -> DataFrame:
    """Per state and UTC day, recomputed from silver: readings, alerts, rate, mean flow."""
    return (
        silver.groupBy("estado", event_date().alias("data_leitura"))
        .agg(
            F.count("event_id").alias("total_leituras"),
            count_alerts().alias("total_alertas_anomalia"),
            rounded_mean("vazao_lps").alias("avg_vazao_lps"),
        )
        .withColumn("pct_anomalias", rounded_pct("total_alertas_anomalia", "total_leituras"))
        .select("estado", "data_leitura", "total_leituras", "total_alertas_anomalia", "avg_vazao_lps", "pct_anomalias")
    )


def hourly_flow_profile(silver: DataFrame) -> DataFrame:
    """Per unit and UTC hour of day over all days: readings, mean and peak flow, mean pressure.

    The daily shape of demand per plant; the night hours are the baseline a
    leak raises. Rows without an event time have a null hour.
    """
    return silver.groupBy("unidade_operacional", F.hour("timestamp_evento").alias("hora_utc")).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean("vazao_lps").alias("avg_vazao_lps"),
        F.round(F.max("vazao_lps"), 2).alias("max_vazao_lps"),
        rounded_mean("pressao_psi").alias("avg_pressao_psi"),
    )
