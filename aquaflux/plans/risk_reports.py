"""Reports that score silver readings with the stored operating-profile model.

The model (``risk_model``: k centroids x 5 features) is read once, checked
for size and embedded in the plan as literals, so scoring is a projection
inside whole-stage codegen: no join, no shuffle, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaflux.functions.metrics import alert_flag, rounded_mean, rounded_pct
from aquaflux.operators import profiles as P
from aquaflux.operators.rollups import event_date
from aquaflux.plans import sql_text as q
from aquaflux.plans.tables import readings, stored_model
from aquaflux.schemas import BAND_CRITICAL, BAND_MODERATE, BAND_NORMAL, MEASURES, SILVER_COLUMNS


def scored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row with cluster, unrounded distance, score and band."""
    return P.score(readings(spark, tables_dir), stored_model(spark, tables_dir))


def feature_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: its five features standardized with the stored model's statistics."""
    rows = readings(spark, tables_dir).select("event_id", "hidrometro_id", "timestamp_evento", *MEASURES)
    return P.standardize(rows, stored_model(spark, tables_dir)).drop(*MEASURES)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 silver columns plus the nearest stored profile."""
    return P.predict(readings(spark, tables_dir), stored_model(spark, tables_dir)).select(
        *SILVER_COLUMNS, "cluster_perfil_operacao"
    )


def centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: distances to all stored centroids, nearest first."""
    rows = readings(spark, tables_dir).select("event_id", "hidrometro_id", "timestamp_evento", *MEASURES)
    scored = P.centroid_distances(rows, stored_model(spark, tables_dir))
    return scored.select("event_id", "hidrometro_id", "timestamp_evento", "distances")


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: the nearest-centroid distance rounded to 2 places."""
    return scored_readings(spark, tables_dir).select("event_id", "hidrometro_id", "timestamp_evento", "score_anomalia_distancia")


def risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: unrounded nearest distance and leak-risk band (strict 1.5 and 2.5)."""
    return scored_readings(spark, tables_dir).select(
        "event_id", "hidrometro_id", "timestamp_evento", "distance", "classificacao_risco"
    )


def leak_risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-risk view: every reading with cluster, score and band."""
    return P.leak_risk(readings(spark, tables_dir), stored_model(spark, tables_dir))


def risk_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per unit, city and band, with the band's share of the unit's readings.

    The share's denominator is a window over the aggregated rows (a few per
    unit), not over the readings.
    """
    counts = (
        scored_readings(spark, tables_dir)
        .groupBy("unidade_operacional", "cidade", "classificacao_risco")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    w = Window.partitionBy("unidade_operacional", "cidade")
    return counts.withColumn("_total", F.sum("readings").over(w)).select(
        "unidade_operacional", "cidade", "classificacao_risco", "readings", rounded_pct("readings", "_total").alias("share_pct")
    )


def cluster_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored profile, including empty ones: readings, alert readings, mean raw measures."""
    model = stored_model(spark, tables_dir)
    per = (
        P.score(readings(spark, tables_dir), model)
        .groupBy("cluster_perfil_operacao")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(alert_flag()).alias("alert_readings"),
            *[rounded_mean(m).alias(f"avg_{m}") for m in MEASURES],
        )
    )
    # every profile of the model, even one no reading is nearest to; the
    # aggregate has at most one row per profile, so it is broadcast
    ids = spark.createDataFrame([(cid,) for cid in sorted(model.centroids)], "cluster_perfil_operacao bigint")
    return ids.join(F.broadcast(per), "cluster_perfil_operacao", "left").select(
        "cluster_perfil_operacao",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("alert_readings", F.lit(0)).alias("alert_readings"),
        *[f"avg_{m}" for m in MEASURES],
    )


def status_vs_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of reported status against model risk band."""
    return (
        scored_readings(spark, tables_dir)
        .groupBy("status_sistema", "classificacao_risco")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def critical_readings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC day: readings, critical and moderate counts, peak score."""
    d = F.col("distance")
    return (
        scored_readings(spark, tables_dir)
        .groupBy("unidade_operacional", "cidade", event_date().alias("data_leitura"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("classificacao_risco") == BAND_CRITICAL).alias("critical"),
            F.count_if(F.col("classificacao_risco") == BAND_MODERATE).alias("moderate"),
            F.round(F.max(d), 2).alias("max_score"),
        )
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per unit: readings and approximate 25/50/75/90/99th percentiles of the distance.

    Quantile sketches merge across tasks; rank error is about 1/accuracy of
    the unit's readings, each reported value one of the unit's distances.
    """
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    df = (
        scored_readings(spark, tables_dir)
        .groupBy("unidade_operacional")
        .agg(F.count(F.lit(1)).alias("readings"), F.percentile_approx("distance", qs, accuracy).alias("_q"))
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return df.select("unidade_operacional", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def feature_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: count, mean and sample standard deviation of its finite values."""
    return P.scaler_frame(readings(spark, tables_dir))


def kmeans_train(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Train k operating profiles on all silver rows; one row per centroid and feature.

    Rows carry the centroid coordinate and the number of rows nearest to it.
    """
    model = P.train_kmeans(readings(spark, tables_dir).select(*MEASURES), k=k)
    rows = [
        (cid, f, float(coords[i]), int(model.sizes.get(cid, 0)))
        for cid, coords in sorted(model.centroids.items())
        for i, f in enumerate(model.features)
    ]
    return spark.createDataFrame(rows, "centroid_id bigint, feature string, centroid_z double, cluster_size bigint")


def _scoring_sql() -> str:
    """DuckDB statement of the scoring: z-scores, distances, nearest centroid."""
    z = []
    for m in MEASURES:
        z.append(
            f"CASE WHEN r.{m} IS NULL OR isnan(r.{m}) OR isinf(r.{m}) OR s_{m} IS NULL OR s_{m} = 0 THEN 0.0 "
            f"ELSE (r.{m} - m_{m}) / s_{m} END AS z_{m}"
        )
    stats = ", ".join(
        f"max(feature_mean) FILTER (WHERE feature = '{m}') AS m_{m}, max(feature_stddev) FILTER (WHERE feature = '{m}') AS s_{m}"
        for m in MEASURES
    )
    coords = ", ".join(f"max(centroid_z) FILTER (WHERE feature = '{m}') AS c_{m}" for m in MEASURES)
    dist = " + ".join(f"(z.z_{m} - c.c_{m}) * (z.z_{m} - c.c_{m})" for m in MEASURES)
    return f"""
WITH st AS (SELECT {stats} FROM risk_model),
cen AS (SELECT centroid_id, {coords} FROM risk_model GROUP BY centroid_id),
z AS (SELECT row_number() OVER () AS rid, r.*, {', '.join(z)} FROM meter_readings r, st),
d AS (SELECT z.*, c.centroid_id, sqrt({dist}) AS dist FROM z, cen c),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, centroid_id) = 1)
"""


SCORING_SQL = _scoring_sql()

BAND_SQL = (
    f"CASE WHEN dist > 2.5 THEN '{BAND_CRITICAL}' WHEN dist > 1.5 THEN '{BAND_MODERATE}' ELSE '{BAND_NORMAL}' END"
)

LEAK_RISK_VIEW_SQL = f"""{SCORING_SQL}
SELECT unidade_operacional, cidade, vazao_lps, pressao_psi, ph_agua, status_sistema,
  centroid_id AS cluster_perfil_operacao, round(dist, 2) AS score_anomalia_distancia, {BAND_SQL} AS classificacao_risco
FROM n
"""

RISK_BAND_SQL = f"""{SCORING_SQL}
SELECT event_id, hidrometro_id, timestamp_evento, dist AS distance, {BAND_SQL} AS classificacao_risco FROM n
"""

KMEANS_ASSIGN_SQL = f"""{SCORING_SQL}
SELECT {', '.join(SILVER_COLUMNS)}, centroid_id AS cluster_perfil_operacao FROM n
"""

ANOMALY_SCORE_SQL = f"""{SCORING_SQL}
SELECT event_id, hidrometro_id, timestamp_evento, round(dist, 2) AS score_anomalia_distancia FROM n
"""

STATUS_VS_RISK_BAND_SQL = f"""{SCORING_SQL}
SELECT status_sistema, {BAND_SQL} AS classificacao_risco, count(*) AS readings FROM n GROUP BY ALL
"""

RISK_BAND_DISTRIBUTION_SQL = f"""{SCORING_SQL},
c AS (SELECT unidade_operacional, cidade, {BAND_SQL} AS classificacao_risco, count(*) AS readings FROM n GROUP BY ALL),
t AS (SELECT *, sum(readings) OVER (PARTITION BY unidade_operacional, cidade) AS total FROM c)
SELECT unidade_operacional, cidade, classificacao_risco, readings, {q.rounded_pct('readings', 'total')} AS share_pct FROM t
"""

CLUSTER_PROFILE_SUMMARY_SQL = f"""{SCORING_SQL},
a AS (SELECT centroid_id, count(*) AS readings, count(*) FILTER (WHERE {q.is_alert()}) AS alert_readings,
  {', '.join(f"{q.rounded_mean(m)} AS avg_{m}" for m in MEASURES)} FROM n GROUP BY centroid_id)
SELECT ids.centroid_id AS cluster_perfil_operacao, coalesce(a.readings, 0) AS readings,
  coalesce(a.alert_readings, 0) AS alert_readings, {', '.join(f"a.avg_{m}" for m in MEASURES)}
FROM (SELECT DISTINCT centroid_id FROM risk_model) ids LEFT JOIN a ON a.centroid_id = ids.centroid_id
"""

CRITICAL_READINGS_DAILY_SQL = f"""{SCORING_SQL}
SELECT unidade_operacional, cidade, CAST(timestamp_evento AS DATE) AS data_leitura, count(*) AS readings,
  count(*) FILTER (WHERE dist > 2.5) AS critical, count(*) FILTER (WHERE dist > 1.5 AND dist <= 2.5) AS moderate,
  round(max(dist), 2) AS max_score
FROM n GROUP BY ALL
"""

FEATURE_STANDARDIZE_SQL = f"""{SCORING_SQL}
SELECT event_id, hidrometro_id, timestamp_evento, {', '.join(f'z_{m}' for m in MEASURES)} FROM z
"""
