"""Reports over silver readings: views, rollups, audits and inventories.

Each function takes the folder of tables and reads ``meter_readings``, the
silver layer as accumulated by many loads (reruns, copies and corrections
included). All are single-pass aggregations or projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.operators import rollups
from aquaflux.operators.profiles import feature_frame
from aquaflux.operators.rollups import event_date
from aquaflux.plans import sql_text as q
from aquaflux.plans.tables import readings
from aquaflux.schemas import EVENT_COLUMNS, MEASURES


def telemetry_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail view: every reading with its UTC event date."""
    return rollups.telemetry_detail(readings(spark, tables_dir))


TELEMETRY_DETAIL_VIEW_SQL = """
SELECT hidrometro_id, unidade_operacional, cidade, timestamp_evento, vazao_lps, pressao_psi, ph_agua,
  turbidez_unt, cloro_residual_mg_l, status_sistema, operador_responsavel, CAST(timestamp_evento AS DATE) AS data_evento
FROM meter_readings
"""


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in an alert status (non-null and not exactly 'NORMAL')."""
    return rollups.alerts(readings(spark, tables_dir))


ALERT_FILTER_SQL = f"SELECT * FROM meter_readings WHERE {q.is_alert()}"


def maintenance_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance-alert view: per unit, city and alert status over all time."""
    return rollups.maintenance_alerts(readings(spark, tables_dir))


MAINTENANCE_ALERT_SUMMARY_SQL = f"""
SELECT unidade_operacional, cidade, status_sistema, count(*) AS quantidade_ocorrencias,
  {q.rounded_mean('pressao_psi')} AS pressao_media_psi, {q.rounded_mean('vazao_lps')} AS vazao_media_lps,
  max(timestamp_evento) AS ultima_ocorrencia
FROM meter_readings WHERE {q.is_alert()}
GROUP BY unidade_operacional, cidade, status_sistema
"""


def _gold_select(prefix: str = "") -> str:
    return f"""count(event_id) AS total_leituras,
  {q.rounded_mean('vazao_lps')} AS avg_vazao_lps, round(max(vazao_lps), 2) AS max_vazao_lps,
  {q.rounded_mean('pressao_psi')} AS avg_pressao_psi, round(max(pressao_psi), 2) AS max_pressao_psi,
  {q.rounded_mean('ph_agua')} AS avg_ph_agua, {q.rounded_mean('turbidez_unt')} AS avg_turbidez_unt,
  {q.rounded_mean('cloro_residual_mg_l')} AS avg_cloro_residual,
  count(*) FILTER (WHERE {q.is_alert()}) AS total_alertas_anomalia"""


DAILY_ROLLUP_SQL = f"""
SELECT estado, cidade, unidade_operacional, CAST(timestamp_evento AS DATE) AS data_leitura,
  {_gold_select()}
FROM meter_readings GROUP BY ALL
"""


def kpi_from_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver to the KPI view: daily rollup per state, city, unit and day, then KPI columns."""
    return rollups.kpis_from_readings(readings(spark, tables_dir))


KPI_FROM_READINGS_SQL = f"""
WITH g AS ({DAILY_ROLLUP_SQL})
SELECT cidade, unidade_operacional, data_leitura, total_leituras, avg_vazao_lps, max_vazao_lps, avg_pressao_psi,
  avg_ph_agua, avg_turbidez_unt, avg_cloro_residual, total_alertas_anomalia,
  {q.rounded_pct('total_alertas_anomalia', 'total_leituras')} AS pct_anomalias
FROM g
"""


def unit_alert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and city over all time: readings, mean flow, alerts and alert percentage."""
    return rollups.unit_alert_rate(readings(spark, tables_dir))


UNIT_ALERT_RATE_SQL = f"""
WITH u AS (
  SELECT unidade_operacional, cidade, count(event_id) AS total_leituras, {q.rounded_mean('vazao_lps')} AS avg_vazao_lps,
    count(*) FILTER (WHERE {q.is_alert()}) AS total_alertas_anomalia
  FROM meter_readings GROUP BY ALL)
SELECT *, {q.rounded_pct('total_alertas_anomalia', 'total_leituras')} AS pct_anomalias FROM u
"""


def meter_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and UTC day: readings, mean and peak flow, mean pressure and alerts."""
    return rollups.meter_daily_summary(readings(spark, tables_dir))


METER_DAILY_SUMMARY_SQL = f"""
SELECT hidrometro_id, CAST(timestamp_evento AS DATE) AS data_leitura, count(event_id) AS total_leituras,
  {q.rounded_mean('vazao_lps')} AS avg_vazao_lps, round(max(vazao_lps), 2) AS max_vazao_lps,
  {q.rounded_mean('pressao_psi')} AS avg_pressao_psi,
  count(*) FILTER (WHERE {q.is_alert()}) AS total_alertas_anomalia
FROM meter_readings GROUP BY ALL
"""


def state_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and UTC day, from silver: readings, alerts, mean flow, alert percentage."""
    return rollups.state_daily_summary(readings(spark, tables_dir))


STATE_DAILY_SUMMARY_SQL = f"""
WITH s AS (
  SELECT estado, CAST(timestamp_evento AS DATE) AS data_leitura, count(event_id) AS total_leituras,
    count(*) FILTER (WHERE {q.is_alert()}) AS total_alertas_anomalia, {q.rounded_mean('vazao_lps')} AS avg_vazao_lps
  FROM meter_readings GROUP BY ALL)
SELECT *, {q.rounded_pct('total_alertas_anomalia', 'total_leituras')} AS pct_anomalias FROM s
"""


def silver_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids held more than once: copies, distinct versions, first and last load.

    Two aggregation levels: rows are first collapsed per (id, version) in
    every task, so exact copies cost nothing in the shuffle; the second
    level counts versions per id.
    """
    silver = readings(spark, tables_dir)
    versions = silver.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("data_processamento").alias("lo"),
        F.max("data_processamento").alias("hi"),
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min("lo").alias("first_load"),
            F.max("hi").alias("last_load"),
        )
        .where(F.col("row_count") > 1)
    )


SILVER_DUPLICATE_AUDIT_SQL = f"""
WITH v AS (
  SELECT {', '.join(EVENT_COLUMNS)}, count(*) AS n, min(data_processamento) AS lo, max(data_processamento) AS hi
  FROM meter_readings GROUP BY ALL)
SELECT event_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count, min(lo) AS first_load, max(hi) AS last_load
FROM v GROUP BY event_id HAVING sum(n) > 1
"""


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, year and month partition: rows, distinct events, time range, loads."""
    return readings(spark, tables_dir).groupBy("estado", "ano", "mes").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.min("timestamp_evento").alias("min_event_time"),
        F.max("timestamp_evento").alias("max_event_time"),
        F.count_distinct("data_processamento").alias("loads"),
    )


SILVER_PARTITION_INVENTORY_SQL = """
SELECT estado, ano, mes, count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
  min(timestamp_evento) AS min_event_time, max(timestamp_evento) AS max_event_time,
  count(DISTINCT data_processamento) AS loads
FROM meter_readings GROUP BY ALL
"""


def late_arrivals_report(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Per load date: rows loaded, rows later than ``max_lag_days``, undated rows, largest lag."""
    silver = readings(spark, tables_dir)
    lag = F.datediff("data_processamento", event_date())
    return (
        silver.withColumn("_lag", lag)
        .groupBy("data_processamento")
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("_lag") > F.lit(max_lag_days)).alias("late_rows"),
            F.count_if(F.col("_lag").isNull()).alias("undated_rows"),
            F.max("_lag").alias("max_lag_days_seen"),
        )
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH l AS (SELECT data_processamento, CAST(data_processamento - CAST(timestamp_evento AS DATE) AS INTEGER) AS lag FROM meter_readings)
SELECT data_processamento, count(*) AS rows_loaded, count(*) FILTER (WHERE lag > 1) AS late_rows,
  count(*) FILTER (WHERE lag IS NULL) AS undated_rows, max(lag) AS max_lag_days_seen
FROM l GROUP BY data_processamento
"""


def gold_days_touched_by_load(spark: SparkSession, tables_dir: str, load_date: dt.date = dt.date(2025, 5, 15)) -> DataFrame:
    """Unit-days one silver load changes, with rows added and whether they are late.

    The load is the rows stamped with ``load_date``; the filter is pushed to
    the scan.
    """
    load = readings(spark, tables_dir).where(F.col("data_processamento") == F.lit(load_date))
    return (
        load.groupBy("estado", "cidade", "unidade_operacional", event_date().alias("data_leitura"))
        .agg(F.count(F.lit(1)).alias("rows_added"))
        .withColumn("late", F.col("data_leitura") < F.date_sub(F.lit(load_date), 1))
    )


GOLD_DAYS_TOUCHED_BY_LOAD_SQL = """
SELECT estado, cidade, unidade_operacional, CAST(timestamp_evento AS DATE) AS data_leitura, count(*) AS rows_added,
  CAST(timestamp_evento AS DATE) < DATE '2025-05-14' AS late
FROM meter_readings WHERE data_processamento = DATE '2025-05-15'
GROUP BY ALL
"""


def model_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures of every reading, nulls kept: the model's input."""
    return feature_frame(readings(spark, tables_dir))


MODEL_FEATURE_FRAME_SQL = f"SELECT {', '.join(MEASURES)} FROM meter_readings"


def approx_distinct_meters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC day: readings and the approximate number of reporting meters.

    HyperLogLog++ sketches merge across tasks, so the hot unit's days cost a
    fixed-size sketch per task rather than a set of its meters.
    """
    return readings(spark, tables_dir).groupBy("unidade_operacional", event_date().alias("data_leitura")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("hidrometro_id", 0.01).alias("active_meters"),
    )


def unit_hourly_flow_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC hour of day: readings, mean and peak flow, mean pressure."""
    return rollups.hourly_flow_profile(readings(spark, tables_dir))


UNIT_HOURLY_FLOW_PROFILE_SQL = f"""
SELECT unidade_operacional, CAST(hour(timestamp_evento) AS INTEGER) AS hora_utc, count(*) AS readings,
  {q.rounded_mean('vazao_lps')} AS avg_vazao_lps, round(max(vazao_lps), 2) AS max_vazao_lps,
  {q.rounded_mean('pressao_psi')} AS avg_pressao_psi
FROM meter_readings GROUP BY ALL
"""
