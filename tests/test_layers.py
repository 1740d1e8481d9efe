"""Bronze -> silver -> gold on hand-made bronze lines, and layer storage round trips.

All bronze lines, meters, sites and operator names below are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aquaflux.operators.rollups import quality_kpis
from aquaflux.plans.gold_jobs import build_gold, refresh_gold
from aquaflux.plans.silver_jobs import compact_silver, load_silver
from aquaflux.schemas import GOLD_SCHEMA, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA
from aquaflux.sources.bronze import read_bronze
from aquaflux.sources.catalog import register_table
from aquaflux.sources.layers import read_gold, read_silver, write_gold, write_silver

SITE = {"hidrometro_id": "HID-0000001", "unidade_operacional": "ETA-Teste", "cidade": "Cidade Teste", "estado": "TT"}


def event(eid, ts, flow, status, **extra):
    body = {"event_id": eid, **SITE, "timestamp": ts,
            "leitura": {"vazao_lps": flow, "pressao_psi": 50.0, "ph_agua": 7.0, "turbidez_unt": 1.0, "cloro_residual_mg_l": 1.0},
            "status_sistema": status, "operador_responsavel": "Operador Teste"}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


EDGE_LINES = [
    event("a", "2024-01-31T10:00:00Z", 10.0, "NORMAL"),
    event("a", "2024-01-31T11:00:00Z", 1.0, "NORMAL"),
    event("b", "2024-01-31T12:00:00.123456+00:00", "1.01", "ALERTA_VAZAO"),
    event("c", "2024-01-31T13:00:00Z", "n/a", None),
    event("d", "2024-01-31T23:30:00-03:00", 5.0, "normal"),
    event("e", "bad", 7.0, "NORMAL"),
    event(None, "2024-02-02T01:00:00Z", 8.0, "NORMAL"),
    event(None, "2024-02-02T02:00:00Z", 9.0, "ALERTA_PRESSAO"),
]


def land(root, files):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return root


def test_bronze_scans_reach_depths_and_extensions(spark, scratch):
    root = land(scratch("bronze"), {
        "top.json": [EDGE_LINES[0]],
        "2024/01/31/batch.json": [EDGE_LINES[1], EDGE_LINES[2]],
        "2024/01/manual.json": [EDGE_LINES[3]],
        "stream/part-0.txt": [EDGE_LINES[4], '{"event_id": "x", "cidade": "Tru'],
    })
    deep = read_bronze(spark, root)
    assert deep.count() == 6
    flat = read_bronze(spark, root, recursive=False)
    assert [r.event_id for r in flat.collect()] == ["a"]
    broken = [r for r in deep.collect() if r.event_id is None]
    assert len(broken) == 1 and all(v is None for v in broken[0])


def test_odd_fields(spark, scratch):
    root = land(scratch("bronze"), {"x.json": [
        json.dumps({"event_id": "n", "hidrometro_id": 1234567, "firmware": "1.2", "timestamp": "2024-01-01T00:00:00Z"}),
        "not json at all",
        json.dumps({"event_id": "m", "cidade": "São Pedro", "leitura": None}),
    ]})
    rows = {r.event_id: r for r in read_bronze(spark, root).collect()}
    assert rows["n"].hidrometro_id == "1234567" and rows["n"].leitura is None
    assert "firmware" not in read_bronze(spark, root).columns
    assert rows["m"].cidade == "São Pedro"
    assert all(v is None for v in rows[None])


def test_edge_rows_through_silver_gold_and_kpis(spark, scratch):
    bronze = land(scratch("bronze"), {"2024/01/31/b.json": EDGE_LINES})
    silver, gold = scratch("silver"), scratch("gold")
    appended, counts = load_silver(spark, bronze, silver, "new_only", dt.date(2024, 2, 3))
    assert (counts.read, counts.unique, counts.written) == (8, 6, 6)
    survivor = {r.event_id: r for r in appended.collect()}
    assert survivor["a"].vazao_lps == 1.0 and survivor[None].vazao_lps == 9.0
    assert survivor["e"].ano is None and survivor["d"].mes == "02" and survivor["d"].dia == "01"
    assert survivor["c"].vazao_lps is None and survivor["b"].vazao_lps == 1.01
    again, counts2 = load_silver(spark, bronze, silver, "new_only", dt.date(2024, 2, 4))
    assert counts2.written == 0 and read_silver(spark, silver).count() == 6
    gold_counts = build_gold(spark, silver, gold, dt.datetime(2024, 2, 4, 3, 0, tzinfo=dt.timezone.utc))
    assert (gold_counts.read, gold_counts.written) == (6, 4)
    kpi = {r.data_leitura: r for r in quality_kpis(read_gold(spark, gold)).collect()}
    d = dt.date
    assert (kpi[d(2024, 1, 31)].total_leituras, kpi[d(2024, 1, 31)].avg_vazao_lps, kpi[d(2024, 1, 31)].pct_anomalias) == (3, 1.01, 33.33)
    assert (kpi[d(2024, 2, 1)].total_alertas_anomalia, kpi[d(2024, 2, 1)].pct_anomalias) == (1, 100.0)
    assert (kpi[d(2024, 2, 2)].total_leituras, kpi[d(2024, 2, 2)].avg_vazao_lps, kpi[d(2024, 2, 2)].pct_anomalias) == (0, 9.0, None)
    assert (kpi[None].total_leituras, kpi[None].pct_anomalias) == (1, 0.0)


def test_append_mode_duplicates_on_rerun(spark, scratch):
    bronze = land(scratch("bronze"), {"b.json": EDGE_LINES})
    silver = scratch("silver")
    load_silver(spark, bronze, silver, "append", dt.date(2024, 2, 3))
    load_silver(spark, bronze, silver, "append", dt.date(2024, 2, 4))
    assert read_silver(spark, silver).count() == 12
    once = scratch("compacted")
    compacted = compact_silver(spark, silver, once)
    assert compacted.count() == 6
    twice = compact_silver(spark, once, scratch("compacted"))
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, compacted.collect()), key=repr)


def silver_rows(spark):
    rows = [
        ("e1", "HID-1", "U1", "C1", "SP", dt.datetime(2025, 3, 5, 1), 1.0, 2.0, 7.0, 1.0, 1.0, "NORMAL", "X", dt.date(2025, 3, 5), 2025, "03", "05"),
        ("e2", "HID-1", "U1", "C1", None, None, None, None, None, None, None, None, None, dt.date(2025, 3, 5), None, None, None),
        ("e3", "HID-2", "U2", "São Brício", "SÃ", dt.datetime(2025, 4, 1), 3.0, 2.0, 7.0, 1.0, 1.0, "ALERTA_VAZAO", "Y", dt.date(2025, 4, 2), 2025, "04", "01"),
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_silver_round_trip_keeps_partition_types(spark, scratch):
    path = scratch("silver")
    write_silver(silver_rows(spark), path)
    back = sorted(read_silver(spark, path).collect(), key=lambda r: r.event_id)
    assert [tuple(r) for r in back] == sorted([tuple(r) for r in silver_rows(spark).collect()], key=lambda r: r[0])
    assert dict(read_silver(spark, path).dtypes)["mes"] == "string"
    write_silver(silver_rows(spark), path)
    assert read_silver(spark, path).count() == 6


def test_gold_overwrite_missing_guard_and_refresh(spark, scratch):
    gold = scratch("gold")
    stale = spark.createDataFrame([("ZQ", "c", "u", dt.date(2025, 1, 1), 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, dt.datetime(2025, 1, 1))], GOLD_SCHEMA)
    write_gold(stale, gold)
    assert build_gold(spark, scratch("nothing-here"), gold).skipped
    assert read_gold(spark, gold).count() == 1
    with pytest.raises(Exception):
        bad = scratch("bad-silver")
        os.makedirs(bad + "/estado=SP")
        # a made-up, deliberately unreadable data file
        with open(bad + "/estado=SP/part-0.parquet", "w") as fh:
            fh.write("not parquet")
        build_gold(spark, bad, gold)
    silver = scratch("silver")
    write_silver(silver_rows(spark), silver)
    counts = build_gold(spark, silver, gold, dt.datetime(2025, 5, 1))
    states = {r.estado for r in read_gold(spark, gold).collect()}
    assert states == {"SP", None, "SÃ"} and counts.written == 3 and counts.read == 3
    load = silver_rows(spark).where(F.col("event_id") == "e3").withColumn("event_id", F.lit("e4"))
    write_silver(load, silver)
    refresh_gold(spark, silver, gold, load, dt.datetime(2025, 5, 2))
    after = {r.estado: r for r in read_gold(spark, gold).collect()}
    assert after["SÃ"].total_leituras == 2 and after["SÃ"].data_processamento_gold == dt.datetime(2025, 5, 2)
    assert after["SP"].data_processamento_gold == dt.datetime(2025, 5, 1)
    first = scratch("first-gold")
    refresh_gold(spark, silver, first, load)
    assert {r.estado for r in read_gold(spark, first).collect()} == states


def test_register_table_replaces_and_sees_new_partitions(spark, scratch):
    first, second = scratch("silver"), scratch("silver")
    write_silver(silver_rows(spark), first)
    write_silver(silver_rows(spark).limit(1), second)
    register_table(spark, "t_silver", first, SILVER_SCHEMA, SILVER_PARTITIONS)
    register_table(spark, "t_silver", second, SILVER_SCHEMA, SILVER_PARTITIONS)
    assert spark.table("t_silver").count() == 1
    write_silver(silver_rows(spark), second)
    from aquaflux.sources.catalog import refresh_partitions

    refresh_partitions(spark, "t_silver")
    assert spark.table("t_silver").count() == 4
    assert dict(spark.table("t_silver").dtypes)["mes"] == "string"
    assert os.path.isdir(first.replace("file:", ""))
    assert set(spark.table("t_silver").columns) == set(SILVER_COLUMNS)


def test_bronze_inferred_schema_read(spark, scratch):
    root = land(scratch("bronze"), {"a.json": [EDGE_LINES[0], EDGE_LINES[2]], "sub/b.txt": [EDGE_LINES[4]]})
    inferred = read_bronze(spark, root, schema=None)
    assert inferred.count() == 3
    assert dict(inferred.dtypes)["event_id"] == "string"


def test_load_from_missing_or_empty_bronze_appends_nothing(spark, scratch):
    silver = scratch("silver")
    appended, counts = load_silver(spark, scratch("no-bronze"), silver)
    assert appended.count() == 0 and (counts.read, counts.unique, counts.written) == (0, 0, 0)
    empty = scratch("empty-bronze").replace("file:", "")
    os.makedirs(empty + "/2025/03/01")
    assert load_silver(spark, empty, silver)[1].written == 0
    assert build_gold(spark, silver, scratch("gold")).skipped
