"""SQL names over the layers: external tables and the four views.

``create_views`` stores the views in the catalog: they read the registered
tables by name, so they outlive the session and follow whatever those tables
hold, a replaced model included. ``register_views`` makes views of DataFrames
that end with the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aquaflux.functions.metrics import SUM_DECIMAL
from aquaflux.operators.profiles import ProfileModel, leak_risk
from aquaflux.operators.rollups import KPI_COLUMNS, maintenance_alerts, quality_kpis, telemetry_detail
from aquaflux.schemas import (
    BAND_CRITICAL,
    BAND_MODERATE,
    BAND_NORMAL,
    CRITICAL_THRESHOLD,
    GOLD_PARTITIONS,
    GOLD_SCHEMA,
    MEASURES,
    MODEL_SCHEMA,
    MODERATE_THRESHOLD,
    NORMAL_STATUS,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
)

# SQL names of the layers' tables and of the stored model.
SILVER_TABLE = "telemetry_silver"
GOLD_TABLE = "telemetry_gold_summary"
MODEL_TABLE = "telemetry_risk_model"

# SQL names the views are registered under.
VIEW_NAMES = {
    "detail": "vw_telemetria_detalhada",
    "kpi": "vw_kpis_qualidade_operacao",
    "alerts": "vw_resumo_alertas_manutencao",
    "leak_risk": "vw_predicao_risco_vazamento",
}


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create or replace an external Parquet table over existing files.

    The table declares its columns and partition columns with explicit types
    and recovers partitions from the directories. Dropping or replacing the
    name never deletes the files. Call again, or ``refresh_partitions``,
    after new partitions are written: a name that already stands for the same
    files and columns is kept, so that its readers never miss it.
    """
    cols = [f for f in schema.fields if f.name not in partition_by] + [
        f for name_ in partition_by for f in schema.fields if f.name == name_
    ]
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name) and _stands_for(spark, name, path, T.StructType(cols)):
        refresh_partitions(spark, name, bool(partition_by))
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl_columns(T.StructType(cols))}) USING parquet{parts} LOCATION '{location}'"
    )
    refresh_partitions(spark, name, bool(partition_by))


def _stands_for(spark: SparkSession, name: str, path: str, schema: T.StructType) -> bool:
    """Whether a registered table has this location and these columns."""
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    same = lambda a, b: files(a).toUri().getPath() == files(b).toUri().getPath()
    columns = [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]
    return "Location" in described and same(described["Location"], path) and columns == [
        (f.name, f.dataType.simpleString()) for f in schema.fields]


def refresh_partitions(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """See the files and partitions written since the table was registered, and forget those removed."""
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_views(spark: SparkSession, silver: DataFrame, gold: DataFrame, model: ProfileModel) -> dict[str, str]:
    """Create or replace the detail, KPI, maintenance-alert and leak-risk views.

    The leak-risk view embeds the model's centroids, so register it again
    after every training run.
    """
    telemetry_detail(silver).createOrReplaceTempView(VIEW_NAMES["detail"])
    quality_kpis(gold).createOrReplaceTempView(VIEW_NAMES["kpi"])
    maintenance_alerts(silver).createOrReplaceTempView(VIEW_NAMES["alerts"])
    register_leak_risk_view(spark, silver, model)
    return dict(VIEW_NAMES)


def register_leak_risk_view(spark: SparkSession, silver: DataFrame, model: ProfileModel) -> str:
    """Create or replace the leak-risk view with the given model."""
    leak_risk(silver, model).createOrReplaceTempView(VIEW_NAMES["leak_risk"])
    return VIEW_NAMES["leak_risk"]


def register_layers(spark: SparkSession, silver_path: str, gold_path: str, model_path: str) -> None:
    """Register the files of silver, gold and the stored model as tables."""
    register_table(spark, SILVER_TABLE, silver_path, SILVER_SCHEMA, SILVER_PARTITIONS)
    register_table(spark, GOLD_TABLE, gold_path, GOLD_SCHEMA, GOLD_PARTITIONS)
    register_table(spark, MODEL_TABLE, model_path, MODEL_SCHEMA)


def _mean(column: str) -> str:
    """Exact mean rounded half away from zero to 2 places (see ``functions.metrics.rounded_mean``)."""
    exact = f"try_cast({column} AS {SUM_DECIMAL})"
    return (f"CASE WHEN count({exact}) = count({column}) THEN CAST(round(try_divide(sum({exact}), count({exact})), 2) AS double) "
            f"ELSE round(avg({column}), 2) END")


DETAIL_VIEW = f"""
SELECT hidrometro_id, unidade_operacional, cidade, timestamp_evento, {', '.join(MEASURES)}, status_sistema,
  operador_responsavel, CAST(timestamp_evento AS date) AS data_evento
FROM {SILVER_TABLE}
"""

KPI_VIEW = f"""
SELECT {', '.join(KPI_COLUMNS)},
  CASE WHEN total_leituras > 0
    THEN (total_alertas_anomalia * 20000 + total_leituras) div (total_leituras * 2) / 100D END AS pct_anomalias
FROM {GOLD_TABLE}
"""

ALERTS_VIEW = f"""
SELECT unidade_operacional, cidade, status_sistema, count(*) AS quantidade_ocorrencias,
  {_mean('pressao_psi')} AS pressao_media_psi, {_mean('vazao_lps')} AS vazao_media_lps,
  max(timestamp_evento) AS ultima_ocorrencia
FROM {SILVER_TABLE} WHERE status_sistema <> '{NORMAL_STATUS}'
GROUP BY unidade_operacional, cidade, status_sistema
"""

# The model becomes one value, read once per query: the features' statistics and the centroids' coordinates.
_STATS = ", ".join(f"max(CASE WHEN feature = '{m}' THEN struct(feature_mean AS mean, feature_stddev AS dev) END) AS {m}" for m in MEASURES)
_COORDINATES = ", ".join(f"max(CASE WHEN feature = '{m}' THEN centroid_z END) AS {m}" for m in MEASURES)
_Z = ", ".join(
    f"CASE WHEN abs({m}) < double('inf') AND abs(model.stats.{m}.dev) > 0 AND abs(model.stats.{m}.dev) < double('inf') "
    f"THEN ({m} - model.stats.{m}.mean) / model.stats.{m}.dev ELSE 0D END AS z_{m}" for m in MEASURES)
_DISTANCE = " + ".join(f"(z_{m} - c.{m}) * (z_{m} - c.{m})" for m in MEASURES)
LEAK_RISK_VIEW = f"""
SELECT unidade_operacional, cidade, vazao_lps, pressao_psi, ph_agua, status_sistema,
  nearest.centroid_id AS cluster_perfil_operacao, round(nearest.distance, 2) AS score_anomalia_distancia,
  CASE WHEN nearest.distance > {CRITICAL_THRESHOLD}D THEN '{BAND_CRITICAL}'
    WHEN nearest.distance > {MODERATE_THRESHOLD}D THEN '{BAND_MODERATE}' ELSE '{BAND_NORMAL}' END AS classificacao_risco
FROM (
  SELECT *, array_min(transform(model.centroids, c -> struct(sqrt({_DISTANCE}) AS distance, c.centroid_id AS centroid_id))) AS nearest
  FROM (
    SELECT *, {_Z} FROM (
      SELECT *, (
        SELECT struct(
          (SELECT struct(*) FROM (SELECT {_STATS} FROM {MODEL_TABLE})) AS stats,
          collect_list(struct(*)) AS centroids)
        FROM (SELECT centroid_id, {_COORDINATES} FROM {MODEL_TABLE} GROUP BY centroid_id)) AS model
      FROM {SILVER_TABLE})))
"""

VIEW_TEXTS = {"detail": DETAIL_VIEW, "kpi": KPI_VIEW, "alerts": ALERTS_VIEW, "leak_risk": LEAK_RISK_VIEW}


def create_views(spark: SparkSession) -> dict[str, str]:
    """Create or replace the four views in the catalog, over the registered tables.

    Any later session of the same catalog can query them. The leak-risk view
    reads the model's table, so a retrained model counts from the next query
    on. Views of the same names that end with this session are dropped.
    """
    for key, name in VIEW_NAMES.items():
        spark.catalog.dropTempView(name)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {VIEW_TEXTS[key]}")
    return dict(VIEW_NAMES)


# Per unit and city, one answer from all four views.
UNIT_OVERVIEW_QUERY = f"""
SELECT unidade_operacional, cidade, sum(readings) AS readings, sum(kpi_days) AS kpi_days, sum(alerts) AS alerts,
  max(last_alert) AS last_alert, sum(critical) AS critical
FROM (
  SELECT unidade_operacional, cidade, count(*) AS readings, 0L AS kpi_days, 0L AS alerts,
    CAST(NULL AS timestamp) AS last_alert, 0L AS critical FROM {VIEW_NAMES['detail']} GROUP BY 1, 2
  UNION ALL SELECT unidade_operacional, cidade, 0, count(*), 0, NULL, 0 FROM {VIEW_NAMES['kpi']} GROUP BY 1, 2
  UNION ALL SELECT unidade_operacional, cidade, 0, 0, sum(quantidade_ocorrencias), max(ultima_ocorrencia), 0
    FROM {VIEW_NAMES['alerts']} GROUP BY 1, 2
  UNION ALL SELECT unidade_operacional, cidade, 0, 0, 0, NULL, count_if(classificacao_risco = '{BAND_CRITICAL}')
    FROM {VIEW_NAMES['leak_risk']} GROUP BY 1, 2)
GROUP BY unidade_operacional, cidade
"""

# The documented user question over the KPI view.
KPI_QUERY = f"""
SELECT cidade, unidade_operacional, total_leituras, avg_vazao_lps, pct_anomalias
FROM {VIEW_NAMES['kpi']}
"""
