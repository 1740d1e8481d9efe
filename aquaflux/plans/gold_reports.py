"""Reports over the stored gold summary and the registered views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.functions.metrics import count_alerts
from aquaflux.operators.rollups import event_date, quality_kpis
from aquaflux.plans import sql_text as q
from aquaflux.plans.tables import daily_gold, readings, stored_model
from aquaflux.schemas import GOLD_KEYS
from aquaflux.sources.catalog import KPI_QUERY, VIEW_NAMES, register_views


def quality_kpi_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view over the stored gold: one row per gold row, with alert percentage."""
    return quality_kpis(daily_gold(spark, tables_dir))


QUALITY_KPI_VIEW_SQL = f"""
SELECT cidade, unidade_operacional, data_leitura, total_leituras, avg_vazao_lps, max_vazao_lps, avg_pressao_psi,
  avg_ph_agua, avg_turbidez_unt, avg_cloro_residual, total_alertas_anomalia,
  {q.rounded_pct('total_alertas_anomalia', 'total_leituras')} AS pct_anomalias
FROM unit_daily_summary
"""


def kpi_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented user query, through SQL over the registered KPI view."""
    quality_kpis(daily_gold(spark, tables_dir)).createOrReplaceTempView(VIEW_NAMES["kpi"])
    return spark.sql(KPI_QUERY)


KPI_SQL_QUERY_SQL = f"""
SELECT cidade, unidade_operacional, total_leituras, avg_vazao_lps,
  {q.rounded_pct('total_alertas_anomalia', 'total_leituras')} AS pct_anomalias
FROM unit_daily_summary
"""


def views_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the four views and count each through SQL."""
    names = register_views(
        spark, readings(spark, tables_dir), daily_gold(spark, tables_dir), stored_model(spark, tables_dir)
    )
    out = None
    for key in ("detail", "kpi", "alerts", "leak_risk"):
        one = spark.sql(f"SELECT '{key}' AS view_name, count(*) AS row_count FROM {names[key]}")
        out = one if out is None else out.unionByName(one)
    return out


VIEWS_REGISTRATION_SQL = f"""
SELECT 'detail' AS view_name, count(*) AS row_count FROM meter_readings
UNION ALL SELECT 'kpi', count(*) FROM unit_daily_summary
UNION ALL SELECT 'alerts', count(*) FROM (SELECT DISTINCT unidade_operacional, cidade, status_sistema FROM meter_readings WHERE {q.is_alert()})
UNION ALL SELECT 'leak_risk', count(*) FROM meter_readings
"""


def silver_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-days whose stored gold reading or alert counts differ from a recount of silver.

    Both sides are aggregated to unit-days before the (null-safe, full
    outer) join, so the join moves one row per unit-day, not per reading.
    """
    recount = readings(spark, tables_dir).groupBy(
        "estado", "cidade", "unidade_operacional", event_date().alias("data_leitura")
    ).agg(F.count("event_id").alias("silver_leituras"), count_alerts().alias("silver_alertas"))
    gold = daily_gold(spark, tables_dir).select(
        *GOLD_KEYS,
        F.col("total_leituras").alias("gold_leituras"),
        F.col("total_alertas_anomalia").alias("gold_alertas"),
    )
    g, s = gold.alias("g"), recount.alias("s")
    cond = None
    for k in GOLD_KEYS:
        c = F.col(f"g.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = g.join(s, cond, "full_outer").withColumn("_in_g", F.col("g.gold_leituras").isNotNull())
    keys = [F.when(F.col("_in_g"), F.col(f"g.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in GOLD_KEYS]
    out = joined.select(*keys, "gold_leituras", "silver_leituras", "gold_alertas", "silver_alertas")
    same = F.col("gold_leituras").eqNullSafe(F.col("silver_leituras")) & F.col("gold_alertas").eqNullSafe(
        F.col("silver_alertas")
    )
    return out.where(~same)


SILVER_GOLD_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT estado, cidade, unidade_operacional, CAST(timestamp_evento AS DATE) AS data_leitura,
    count(event_id) AS silver_leituras, count(*) FILTER (WHERE {q.is_alert()}) AS silver_alertas
  FROM meter_readings GROUP BY ALL),
g AS (SELECT estado, cidade, unidade_operacional, data_leitura, total_leituras AS gold_leituras,
  total_alertas_anomalia AS gold_alertas FROM unit_daily_summary)
SELECT coalesce(g.estado, s.estado) AS estado, coalesce(g.cidade, s.cidade) AS cidade,
  coalesce(g.unidade_operacional, s.unidade_operacional) AS unidade_operacional,
  coalesce(g.data_leitura, s.data_leitura) AS data_leitura,
  g.gold_leituras, s.silver_leituras, g.gold_alertas, s.silver_alertas
FROM g FULL OUTER JOIN s ON g.estado IS NOT DISTINCT FROM s.estado AND g.cidade IS NOT DISTINCT FROM s.cidade
  AND g.unidade_operacional IS NOT DISTINCT FROM s.unidade_operacional AND g.data_leitura IS NOT DISTINCT FROM s.data_leitura
WHERE g.gold_leituras IS DISTINCT FROM s.silver_leituras OR g.gold_alertas IS DISTINCT FROM s.silver_alertas
"""
