"""Physical plans: pushdown, pruning, and no Python in scoring."""

from aquaflux.plans import risk_reports, silver_reports
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_filter_pushes_the_status_predicate(spark):
    text = plan(silver_reports.alert_filter(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(status_sistema), Not(EqualTo(status_sistema,NORMAL))]" in text


def test_rollup_reads_only_needed_columns(spark):
    text = plan(silver_reports.unit_alert_rate(spark, tables("sf0.001")))
    assert "ReadSchema: struct<event_id:string,unidade_operacional:string,cidade:string,vazao_lps:double,status_sistema:string>" in text


def test_load_day_filter_reaches_the_scan(spark):
    text = plan(silver_reports.gold_days_touched_by_load(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(data_processamento), EqualTo(data_processamento,2025-05-15)]" in text


def test_scoring_has_no_python_and_no_exchange(spark):
    text = plan(risk_reports.leak_risk_view(spark, tables("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text and "Exchange" not in text


def test_one_shuffle_per_rollup(spark):
    text = plan(silver_reports.meter_daily_summary(spark, tables("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1


def test_state_month_slice_prunes_partitions(spark, scratch):
    from aquaflux.plans.silver_jobs import state_month
    from aquaflux.plans.tables import readings
    from aquaflux.sources.layers import read_silver, write_silver

    path = scratch("silver")
    write_silver(readings(spark, tables("sf0.001")), path)
    sliced = state_month(read_silver(spark, path), "AQ", 2025, "04")
    text = plan(sliced)
    assert "PartitionFilters: [isnotnull(estado" in text and "(estado" in text and "(mes" in text
    assert "PushedFilters: []" in text
    assert sliced.count() == readings(spark, tables("sf0.001")).where("estado = 'AQ' AND ano = 2025 AND mes = '04'").count()


def test_silver_load_never_shuffles_silver(spark, scratch):
    from aquaflux.plans.silver_jobs import drop_known_ids
    from aquaflux.plans.tables import readings

    silver = readings(spark, tables("sf0.001"))
    batch = silver.select("event_id").limit(10)
    text = plan(drop_known_ids(spark, batch, silver, 10))
    assert "LeftSemi, BuildRight" in text and "LeftAnti" in text
    scan = [line for line in text.splitlines() if "meter_readings.parquet" in line and "ReadSchema: struct<event_id:string>" in line]
    assert scan


def test_no_scoring_filter_is_pushed_into_the_scan(spark):
    # the nearest-centroid id is never null, so joins on it add no filter that recomputes distances
    text = plan(risk_reports.cluster_profile_summary(spark, tables("sf0.001")))
    assert "DataFilters: []" in text and "Filter CASE" not in text
