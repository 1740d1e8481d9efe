"""Stored views: equal to the DataFrame views, visible to later sessions, and following the tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aquaflux.operators.profiles import ProfileModel, leak_risk
from aquaflux.operators.rollups import maintenance_alerts, quality_kpis, telemetry_detail
from aquaflux.plans.refresh import LakehousePaths, register
from aquaflux.plans.tables import daily_gold, readings, stored_model
from aquaflux.schemas import MODEL_NAME
from aquaflux.session import use_utc
from aquaflux.sources.catalog import SILVER_TABLE, VIEW_NAMES
from aquaflux.sources.layers import write_gold, write_silver
from aquaflux.sources.model_store import load_model, save_model
from tests.conftest import rows_of, tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_views_serve_later_sessions(spark, scratch, scale):
    data = tables(scale)
    silver, gold = readings(spark, data), daily_gold(spark, data)
    paths = LakehousePaths("", scratch("silver"), scratch("gold"), scratch("models"))
    early = F.coalesce(F.col("data_processamento") < F.lit(dt.date(2025, 4, 15)), F.lit(True))
    write_silver(silver.where(early), paths.silver)
    write_gold(gold, paths.gold)
    save_model(spark, stored_model(spark, data), paths.models, MODEL_NAME)
    register(spark, paths)
    write_silver(silver.where(~early), paths.silver)
    for _ in range(2):  # the second time changes nothing
        assert register(spark, paths) == VIEW_NAMES
        later = spark.newSession()
        use_utc(later)
        model = load_model(spark, paths.models, MODEL_NAME)
        for key, want in {"detail": telemetry_detail(silver), "kpi": quality_kpis(gold), "alerts": maintenance_alerts(silver),
                          "leak_risk": leak_risk(silver, model)}.items():
            got = later.table(VIEW_NAMES[key])
            assert got.columns == want.columns and rows_of(got.collect()) == rows_of(want.collect()), key


def test_leak_risk_view_follows_a_replaced_model(spark, scratch):
    data = tables("sf0.001")
    paths = LakehousePaths("", scratch("silver"), scratch("gold"), scratch("models"))
    write_silver(readings(spark, data), paths.silver)
    write_gold(daily_gold(spark, data), paths.gold)
    model = stored_model(spark, data)
    save_model(spark, model, paths.models, MODEL_NAME)
    register(spark, paths)
    other = ProfileModel(model.features, model.means, model.stddevs, {7: (0.0,) * 5, 8: (9.0,) * 5})
    save_model(spark, other, paths.models, MODEL_NAME)
    clusters = spark.newSession().table(VIEW_NAMES["leak_risk"]).select("cluster_perfil_operacao").distinct()
    assert {r[0] for r in clusters.collect()} == {7, 8}


def test_registration_forgets_removed_partitions(spark, scratch):
    rows = readings(spark, tables("sf0.001"))
    silver, gold, models = scratch("silver"), scratch("gold"), scratch("models")
    write_silver(rows, silver)
    write_gold(daily_gold(spark, tables("sf0.001")), gold)
    save_model(spark, stored_model(spark, tables("sf0.001")), models, MODEL_NAME)
    register(spark, LakehousePaths("", silver, gold, models))
    state = rows.where("estado IS NOT NULL").first().estado
    left = rows.where(F.col("estado") == state)
    left.write.mode("overwrite").partitionBy("estado", "ano", "mes").parquet(silver)
    register(spark, LakehousePaths("", silver, gold, models))
    assert spark.table(SILVER_TABLE).count() == left.count()
