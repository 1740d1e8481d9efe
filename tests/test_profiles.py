"""K-means training, model storage and scoring on made-up readings."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aquaflux.operators.profiles import ProfileModel, fit_scaler, score, train_kmeans
from aquaflux.schemas import MEASURES
from aquaflux.sources.model_store import load_model, save_model


def blobs(spark, n=60, centers=((0, 0, 0, 0, 0), (10, 10, 10, 10, 10), (-10, 5, 0, 3, -8))):
    rnd = random.Random(7)
    rows, truth = [], []
    for label, c in enumerate(centers):
        for _ in range(n):
            rows.append(tuple(float(x + rnd.gauss(0, 0.3)) for x in c))
            truth.append(label)
    return spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES)), truth


def test_recovers_separated_groups(spark):
    df, truth = blobs(spark)
    model = train_kmeans(df, k=3)
    assert sorted(model.sizes.values()) == [60, 60, 60]
    assigned = [r.cluster_perfil_operacao for r in score(df.coalesce(1), model).collect()]
    groups = {}
    for t, a in zip(truth, assigned):
        groups.setdefault(t, set()).add(a)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_centroids_are_stationary(spark):
    df, _ = blobs(spark, n=40)
    model = train_kmeans(df, k=3)
    zs = [F.col(f"z_{m}") for m in MEASURES]
    from aquaflux.operators.profiles import with_nearest, z_columns

    z = with_nearest(df.select(*z_columns(model)), model, centroid="c")
    means = {r.c: r for r in z.groupBy("c").agg(*[F.avg(c).alias(c._jc.toString()) for c in zs]).collect()}
    for cid, coords in model.centroids.items():
        for i, m in enumerate(MEASURES):
            assert abs(means[cid][f"z_{m}"] - coords[i]) < 0.01


def test_fewer_distinct_points_than_k_is_an_error(spark):
    df = spark.createDataFrame([(1.0,) * 5] * 10 + [(2.0,) * 5] * 10, ", ".join(f"{m} double" for m in MEASURES))
    with pytest.raises(ValueError):
        train_kmeans(df, k=3)


def test_nulls_constant_features_and_zero_deviation(spark):
    rows = [(float(i), None, 7.0, float(i % 3), float(i * 2)) for i in range(30)]
    df = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES))
    stats = fit_scaler(df)
    assert stats.counts["pressao_psi"] == 0 and stats.stddevs["pressao_psi"] is None
    assert stats.stddevs["ph_agua"] == 0.0
    model = train_kmeans(df, k=3)
    scored = score(df, model).select("distance", "cluster_perfil_operacao").collect()
    assert all(r.distance is not None and math.isfinite(r.distance) for r in scored)


def test_equidistant_point_takes_lowest_id(spark):
    model = ProfileModel(MEASURES, {m: 0.0 for m in MEASURES}, {m: 1.0 for m in MEASURES},
                         {2: (1.0, 0, 0, 0, 0), 1: (-1.0, 0, 0, 0, 0), 3: (5.0, 5, 5, 5, 5)})
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0)], ", ".join(f"{m} double" for m in MEASURES))
    r = score(df, model).first()
    assert r.cluster_perfil_operacao == 1 and r.distance == 1.0 and r.classificacao_risco == "OPERACAO_NORMAL"


def test_model_store_replaces_and_round_trips(spark, scratch):
    store = scratch("models")
    df, _ = blobs(spark, n=20)
    first = train_kmeans(df, k=3, trained_at=dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    second = train_kmeans(df, k=2, trained_at=dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc))
    save_model(spark, first, store)
    save_model(spark, second, store)
    back = load_model(spark, store, second.name)
    assert len(back.centroids) == 2
    a = score(df, second).select("cluster_perfil_operacao", "distance").collect()
    b = score(df, back).select("cluster_perfil_operacao", "distance").collect()
    assert a == b


def test_training_refuses_unsettled_and_oversized_models(spark):
    rng = random.Random(4)
    rows = [tuple(rng.random() for _ in MEASURES) for _ in range(2000)]
    df = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES))
    with pytest.raises(ValueError, match="stationary"):
        train_kmeans(df, k=8, max_iter=1)
    with pytest.raises(ValueError, match="rows"):
        train_kmeans(df, k=2001)
