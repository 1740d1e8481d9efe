"""Operating-profile model: standardization, K-means training and scoring.

A model is a small table: for each centroid and feature, the feature's
training mean and sample standard deviation and the centroid's coordinate in
standardized units. Its size is k x features (bounded; 3 x 5 by default), so
scoring embeds it in the plan as literals: every reading is scored by column
expressions inside whole-stage codegen, with no join, no Python and no
shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.schemas import (
    BAND_CRITICAL,
    BAND_MODERATE,
    BAND_NORMAL,
    CRITICAL_THRESHOLD,
    MEASURES,
    MODEL_COLUMNS,
    MODEL_NAME,
    MODEL_SCHEMA,
    MODERATE_THRESHOLD,
)

# Largest model accepted from storage: centroids x features rows.
MAX_MODEL_ROWS = 10_000


@dataclass
class ProfileModel:
    """K-means operating profiles over standardized features."""

    features: tuple[str, ...]
    means: dict[str, float | None]
    stddevs: dict[str, float | None]
    centroids: dict[int, tuple[float, ...]]
    name: str = MODEL_NAME
    trained_at: dt.datetime | None = None
    sizes: dict[int, int] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ProfileModel":
        """Read a model from its table form (one row per centroid and feature).

        The row count is checked against ``MAX_MODEL_ROWS`` before anything
        is brought to the driver.
        """
        rows = df.select(*MODEL_COLUMNS).limit(MAX_MODEL_ROWS + 1).collect()
        if len(rows) > MAX_MODEL_ROWS:
            raise ValueError(f"model table has more than {MAX_MODEL_ROWS} rows")
        if not rows:
            raise ValueError("model table is empty")
        features = tuple(f for f in MEASURES if any(r.feature == f for r in rows)) + tuple(
            sorted({r.feature for r in rows} - set(MEASURES))
        )
        means = {r.feature: r.feature_mean for r in rows}
        stds = {r.feature: r.feature_stddev for r in rows}
        coords: dict[int, dict[str, float]] = {}
        for r in rows:
            coords.setdefault(int(r.centroid_id), {})[r.feature] = r.centroid_z
        centroids = {cid: tuple(c[f] for f in features) for cid, c in sorted(coords.items())}
        return cls(features, means, stds, centroids, rows[0].model_name, rows[0].trained_at)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The model as its table form."""
        rows = [
            (cid, f, self.means[f], self.stddevs[f], float(coords[i]), self.name, self.trained_at)
            for cid, coords in sorted(self.centroids.items())
            for i, f in enumerate(self.features)
        ]
        return spark.createDataFrame(rows, MODEL_SCHEMA)


def z_score(value: Column, mean: float | None, stddev: float | None) -> Column:
    """(value - mean) / stddev, or 0 for a null or non-finite value or a
    zero, null or non-finite deviation."""
    usable = stddev is not None and mean is not None and math.isfinite(stddev) and stddev != 0
    if not usable:
        return F.lit(0.0)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, (value - F.lit(float(mean))) / F.lit(float(stddev))).otherwise(F.lit(0.0))


def z_columns(model_or_stats, features: tuple[str, ...] | None = None) -> list[Column]:
    """Standardized feature columns named ``z_<feature>``."""
    feats = features or model_or_stats.features
    return [
        z_score(F.col(f), model_or_stats.means.get(f), model_or_stats.stddevs.get(f)).alias(f"z_{f}")
        for f in feats
    ]


def _distance(zs: list[Column], centroid: tuple[float, ...]) -> Column:
    total = None
    for z, c in zip(zs, centroid):
        d = z - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return F.sqrt(total)


def distance_structs(model: ProfileModel, zs: list[Column] | None = None) -> Column:
    """Array of (distance, centroid_id) for every centroid, nearest first.

    Sorted by distance, then by id, so the first element is the nearest
    centroid with the lowest id on a tie.
    """
    zs = zs if zs is not None else [F.col(f"z_{f}") for f in model.features]
    items = [
        F.struct(_distance(zs, coords).alias("distance"), F.lit(cid).cast("bigint").alias("centroid_id"))
        for cid, coords in sorted(model.centroids.items())
    ]
    return F.array_sort(F.array(*items))


def with_nearest(
    df: DataFrame,
    model: ProfileModel,
    zs: list[Column] | None = None,
    distance: str = "distance",
    centroid: str = "cluster_perfil_operacao",
) -> DataFrame:
    """Add the nearest centroid's distance and id (lowest id on a tie).

    Distances are plain double columns, computed once per row; the nearest
    is their ``least`` and the first id reaching it, all inside codegen.
    """
    zs = zs if zs is not None else [F.col(f"z_{f}") for f in model.features]
    ids = sorted(model.centroids)
    tmp = [f"_d{i}" for i in range(len(ids))]
    with_d = df.withColumns({t: _distance(zs, model.centroids[cid]) for t, cid in zip(tmp, ids)})
    best = F.least(*[F.col(t) for t in tmp]) if len(tmp) > 1 else F.col(tmp[0])
    with_best = with_d.withColumn(distance, best)
    # the first id whose distance is the least; the last id closes the chain,
    # so the column is never null and no null check on it is pushed below
    # a join or aggregate (which would compute the distances again)
    pick = F.lit(ids[-1]).cast("bigint")
    for t, cid in reversed(list(zip(tmp[:-1], ids[:-1]))):
        pick = F.when(F.col(t) == F.col(distance), F.lit(cid).cast("bigint")).otherwise(pick)
    return with_best.withColumn(centroid, pick).drop(*tmp)


def feature_frame(df: DataFrame, features: tuple[str, ...] = MEASURES) -> DataFrame:
    """The model's input: the feature columns of every row, nulls kept."""
    return df.select(*features)


def standardize(df: DataFrame, stats: "ProfileModel | ScalerStats") -> DataFrame:
    """Add ``z_<feature>`` columns with the given training statistics."""
    return df.select(*df.columns, *z_columns(stats))


def predict(df: DataFrame, model: ProfileModel, column: str = "cluster_perfil_operacao") -> DataFrame:
    """Pass every input column through and add the nearest centroid's id."""
    return with_nearest(df, model, z_columns(model), "_dist", column).drop("_dist")


def centroid_distances(df: DataFrame, model: ProfileModel, column: str = "distances") -> DataFrame:
    """Add an array of (centroid_id, distance) for every centroid, nearest first
    (ties by lower id); distances are not rounded."""
    arr = distance_structs(model, z_columns(model))
    ordered = F.transform(arr, lambda s: F.struct(s["centroid_id"].alias("centroid_id"), s["distance"].alias("distance")))
    return df.withColumn(column, ordered)


def risk_band(distance: Column, moderate: float = MODERATE_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> Column:
    """Leak-risk band of an unrounded distance, with strict thresholds."""
    return (
        F.when(distance > F.lit(critical), F.lit(BAND_CRITICAL))
        .when(distance > F.lit(moderate), F.lit(BAND_MODERATE))
        .otherwise(F.lit(BAND_NORMAL))
    )


def score(df: DataFrame, model: ProfileModel, moderate: float = MODERATE_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> DataFrame:
    """Pass every input column through and add the scoring columns.

    Adds ``cluster_perfil_operacao`` (nearest centroid id), ``distance``
    (unrounded), ``score_anomalia_distancia`` (rounded to 2 places) and
    ``classificacao_risco``. The nearest centroid is computed once per row.
    """
    zs = z_columns(model)
    keep = [F.col(c) for c in df.columns]
    near = with_nearest(df, model, zs, "_dist", "_cid")
    d = F.col("_dist")
    return near.select(
        *keep,
        F.col("_cid").alias("cluster_perfil_operacao"),
        d.alias("distance"),
        F.round(d, 2).alias("score_anomalia_distancia"),
        risk_band(d, moderate, critical).alias("classificacao_risco"),
    )


def leak_risk(silver: DataFrame, model: ProfileModel) -> DataFrame:
    """Leak-risk view: unit, city, three measures, status, cluster, score and band."""
    return score(silver, model).select(
        "unidade_operacional",
        "cidade",
        "vazao_lps",
        "pressao_psi",
        "ph_agua",
        "status_sistema",
        "cluster_perfil_operacao",
        "score_anomalia_distancia",
        "classificacao_risco",
    )


@dataclass
class ScalerStats:
    """Standardization statistics of the training features."""

    features: tuple[str, ...]
    counts: dict[str, int]
    means: dict[str, float | None]
    stddevs: dict[str, float | None]
    rows: int = 0


def scaler_aggregates(features: tuple[str, ...] = MEASURES) -> list[Column]:
    """Count, mean and sample deviation of each feature's finite values."""
    out = []
    for f in features:
        v = F.col(f)
        finite = F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
        out += [
            F.count(finite).alias(f"n_{f}"),
            F.avg(finite).alias(f"mean_{f}"),
            F.stddev_samp(finite).alias(f"std_{f}"),
        ]
    return out


def scaler_frame(df: DataFrame, features: tuple[str, ...] = MEASURES) -> DataFrame:
    """Standardization statistics as rows: feature, n_values, mean, stddev.

    One pass with a global partial aggregation; the deviation is null for
    fewer than two values.
    """
    wide = df.agg(*scaler_aggregates(features))
    rows = ", ".join(f"'{f}', `n_{f}`, `mean_{f}`, `std_{f}`" for f in features)
    return wide.selectExpr(
        f"stack({len(features)}, {rows}) as (feature, n_values, feature_mean, feature_stddev)"
    )


def fit_scaler(df: DataFrame, features: tuple[str, ...] = MEASURES) -> ScalerStats:
    """Fit the standardization statistics (one aggregation, one row to the driver)."""
    row = df.agg(*scaler_aggregates(features), F.count(F.lit(1)).alias("_rows")).first()
    return ScalerStats(
        features,
        {f: int(row[f"n_{f}"]) for f in features},
        {f: row[f"mean_{f}"] for f in features},
        {f: row[f"std_{f}"] for f in features},
        int(row["_rows"]),
    )


def _lloyd_step(
    zdf: DataFrame, features: tuple[str, ...], centroids: dict[int, tuple[float, ...]], znames: list[str]
) -> tuple[dict[int, int], dict[int, tuple[float, ...]]]:
    """Assign every row to its nearest centroid and average each cluster.

    One aggregation over k keys: each task reduces its rows to k partial
    sums before the exchange, so the shuffle moves k rows per task. A
    cluster that gets no rows keeps its centroid.
    """
    model = ProfileModel(features, {}, {}, centroids)
    assigned = with_nearest(zdf, model, [F.col(c) for c in znames], "_dist", "_cid")
    rows = assigned.groupBy("_cid").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(z).alias(z) for z in znames]).collect()
    sizes = {c: 0 for c in centroids}
    moved = dict(centroids)
    for r in rows:
        cid = int(r["_cid"])
        sizes[cid] = int(r["_n"])
        moved[cid] = tuple(r[z] / sizes[cid] for z in znames)
    return sizes, moved


def _starting_centroids(
    zdf: DataFrame, znames: list[str], k: int, seed: int, max_iter: int, tol: float
) -> list[tuple[float, ...]]:
    """Cluster centers of MLlib's k-means over all standardized vectors.

    Where many vectors repeat, MLlib may find fewer than k distinct centers;
    k distinct vectors are taken then.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=znames, outputCol="_features").transform(zdf).select("_features")
    fitted = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features").fit(vectors)
    centers = {tuple(float(x) for x in c) for c in fitted.clusterCenters()}
    if len(centers) < k:
        centers = {tuple(float(x) for x in r) for r in zdf.select(*znames).distinct().orderBy(*znames).limit(k).collect()}
    if len(centers) < k:
        raise ValueError(f"fewer than {k} distinct standardized points to train on")
    return sorted(centers)


def train_kmeans(
    df: DataFrame,
    k: int = 3,
    features: tuple[str, ...] = MEASURES,
    max_iter: int = 200,
    tol: float = 2.5e-3,
    name: str = MODEL_NAME,
    trained_at: dt.datetime | None = None,
    seed: int = 1,
) -> ProfileModel:
    """Train K-means profiles on the standardized features of every row.

    MLlib's k-means (k-means|| with ``seed``) on all rows gives the starting
    centroids. Lloyd passes as Spark aggregations follow: each assigns every row
    to its nearest centroid with column expressions and sums the assigned
    z-vectors per centroid (k partial sums per task in the shuffle). They stop
    when every centroid lies within ``tol`` of the mean of the rows nearest to it,
    a stationary partition measured on all rows. An empty cluster keeps its
    centroid. Errors: fewer than k distinct z-vectors, no such partition after
    ``max_iter`` passes, and a model too large to be loaded again.
    """
    if k * len(features) > MAX_MODEL_ROWS:
        raise ValueError(f"a model of {k} centroids has more than {MAX_MODEL_ROWS} rows")
    stats = fit_scaler(df, features)
    zdf = df.select(*z_columns(stats, features))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if zdf.rdd.getNumPartitions() < parallelism:
        # few large input files: spread the cached features over every core
        zdf = zdf.repartition(parallelism)
    zdf = zdf.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        znames = [f"z_{f}" for f in features]
        seeds = _starting_centroids(zdf, znames, k, seed, max_iter, tol)
        centroids = {i + 1: s for i, s in enumerate(seeds)}
        sizes: dict[int, int] = {}
        for _ in range(max_iter):
            sizes, means = _lloyd_step(zdf, features, centroids, znames)
            gap = max(max(abs(a - b) for a, b in zip(means[c], centroids[c])) for c in centroids)
            if gap <= tol:
                # every centroid is within tol of the mean of the rows nearest to it
                break
            centroids = means
        else:
            raise ValueError(f"no stationary partition after {max_iter} passes")
    finally:
        zdf.unpersist()
    return ProfileModel(
        features,
        dict(stats.means),
        dict(stats.stddevs),
        centroids,
        name=name,
        trained_at=trained_at,
        sizes=sizes,
    )
