"""Streaming jobs stopped and restarted from their checkpoints.

The message bodies below are made up for the tests.
"""

import datetime as dt
import json

from aquaflux.operators.rollups import daily_summary
from aquaflux.schemas import GOLD_COLUMNS, SILVER_SCHEMA
from aquaflux.sources.layers import read_silver
from aquaflux.streaming.landing import land_bronze
from aquaflux.streaming.rollups import start_daily_summary_stream
from aquaflux.streaming.silver_stream import start_silver_stream


def body(i, ts="2025-03-01T10:00:00Z"):
    return json.dumps({"event_id": f"ev-{i % 7}", "hidrometro_id": "HID-0000001", "unidade_operacional": "U",
                       "cidade": "C", "estado": "SP", "timestamp": ts,
                       "leitura": {"vazao_lps": i, "pressao_psi": 1, "ph_agua": 7, "turbidez_unt": 1, "cloro_residual_mg_l": 1},
                       "status_sistema": "NORMAL", "operador_responsavel": "O"})


def feed(spark, folder, values):
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(folder)


def source(spark, folder):
    return spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(folder)


def test_landing_restart_neither_loses_nor_repeats(spark, scratch):
    src, out, ck = scratch("src"), scratch("bronze"), scratch("ck")
    first = [body(i) for i in range(5)] + ["{broken"]
    feed(spark, src, first)
    land_bronze(source(spark, src), out, ck).awaitTermination()
    second = [body(i) for i in range(5, 9)]
    feed(spark, src, second)
    land_bronze(source(spark, src), out, ck).awaitTermination()
    land_bronze(source(spark, src), out, ck).awaitTermination()
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(first + second)


def test_silver_stream_appends_each_id_once(spark, scratch):
    src, silver, ck = scratch("src"), scratch("silver"), scratch("ck")
    feed(spark, src, [body(i) for i in range(5)])
    start_silver_stream(spark, source(spark, src), silver, ck).awaitTermination()
    feed(spark, src, [body(i) for i in range(5, 12)] + [body(3, "2025-02-01T00:00:00Z")])
    start_silver_stream(spark, source(spark, src), silver, ck).awaitTermination()
    ids = [r.event_id for r in read_silver(spark, silver).collect()]
    assert sorted(ids) == sorted({f"ev-{i % 7}" for i in range(12)})


def test_daily_summary_stream_equals_batch_rollup(spark, scratch):
    rows = [
        ("e1", "M", "U", "C", "SP", dt.datetime(2025, 3, 1, 1), 1.0, 2.0, 7.0, 1.0, 1.0, "NORMAL", "O", dt.date(2025, 3, 1), 2025, "03", "01"),
        ("e2", "M", "U", "C", "SP", dt.datetime(2025, 3, 1, 2), 1.01, 2.0, 7.0, 1.0, 1.0, "ALERTA_VAZAO", "O", dt.date(2025, 3, 2), 2025, "03", "01"),
        ("e3", "M", "U", "C", "SP", dt.datetime(1970, 1, 1), 5.0, 2.0, 7.0, 1.0, 1.0, None, "O", dt.date(2025, 4, 1), 1970, "01", "01"),
        (None, "M", "U", "C", None, None, None, None, None, None, None, "normal", "O", dt.date(2025, 4, 2), None, None, None),
    ]
    src, out, ck = scratch("src"), scratch("out"), scratch("ck")
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    df.limit(2).coalesce(1).write.parquet(src)
    stream = lambda: spark.readStream.schema(SILVER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    start_daily_summary_stream(spark, stream(), out, ck).awaitTermination()
    spark.createDataFrame(rows[2:], SILVER_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start_daily_summary_stream(spark, stream(), out, ck).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    want = sorted(map(tuple, daily_summary(df).drop("data_processamento_gold").collect()), key=repr)
    assert got == want
    assert len(GOLD_COLUMNS) == 14


def test_incremental_load_from_the_bronze_file_stream(spark, scratch):
    import os

    from aquaflux.sources.bronze import bronze_file_stream

    bronze, silver, ck = scratch("bronze"), scratch("silver"), scratch("ck")
    local = bronze.replace("file:", "")
    os.makedirs(local + "/2025/03/01")
    with open(local + "/2025/03/01/a.json", "w", encoding="utf-8") as fh:
        fh.write("".join(body(i) + "\n" for i in range(4)))
    start_silver_stream(spark, bronze_file_stream(spark, bronze), silver, ck).awaitTermination()
    os.makedirs(local + "/stream")
    with open(local + "/stream/b.txt", "w", encoding="utf-8") as fh:
        fh.write("".join(body(i) + "\n" for i in range(2, 9)))
    start_silver_stream(spark, bronze_file_stream(spark, bronze), silver, ck).awaitTermination()
    ids = sorted(r.event_id for r in read_silver(spark, silver).collect())
    assert ids == sorted({f"ev-{i % 7}" for i in range(9)})


def test_modified_after_reads_only_newer_files(spark, scratch):
    import os
    import time

    from aquaflux.sources.bronze import read_bronze

    bronze = scratch("bronze").replace("file:", "")
    os.makedirs(bronze)
    with open(bronze + "/old.json", "w", encoding="utf-8") as fh:
        fh.write(body(1) + "\n")
    time.sleep(1.2)
    cut = dt.datetime.now(dt.timezone.utc)
    time.sleep(1.2)
    with open(bronze + "/new.json", "w", encoding="utf-8") as fh:
        fh.write(body(2) + "\n")
    assert [r.event_id for r in read_bronze(spark, bronze, modified_after=cut).collect()] == ["ev-2"]


def test_continuous_trigger_scores_every_row(spark, scratch):
    from aquaflux.operators.profiles import ProfileModel
    from aquaflux.streaming.scoring import start_risk_scoring_stream

    rows = [
        ("e1", "M", "U", "C", "SP", dt.datetime(2025, 3, 1, 1), 1.0, 2.0, 7.0, 1.0, 1.0, "NORMAL", "O", dt.date(2025, 3, 1), 2025, "03", "01"),
        ("e2", "M", "U", "C", "SP", None, None, None, None, None, None, None, "O", dt.date(2025, 3, 2), None, None, None),
    ]
    src, out, ck = scratch("src"), scratch("out"), scratch("ck")
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(src)
    model = ProfileModel(("vazao_lps", "pressao_psi", "ph_agua", "turbidez_unt", "cloro_residual_mg_l"),
                         {m: 0.0 for m in ("vazao_lps", "pressao_psi", "ph_agua", "turbidez_unt", "cloro_residual_mg_l")},
                         {m: 1.0 for m in ("vazao_lps", "pressao_psi", "ph_agua", "turbidez_unt", "cloro_residual_mg_l")},
                         {1: (0.0,) * 5, 2: (1.0,) * 5})
    stream = spark.readStream.schema(SILVER_SCHEMA).parquet(src)
    query = start_risk_scoring_stream(spark, stream, model, out, ck, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.cluster_perfil_operacao for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == 2 and got <= {1, 2}
