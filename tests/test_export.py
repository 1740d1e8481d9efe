"""The masked export. Names and secrets are made up for the tests."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from aquaflux.plans.export_jobs import export_masked, mask_operators, read_masked
from aquaflux.plans.tables import readings
from tests.conftest import rows_of, tables

SECRET = "made-up secret"


def names(spark, *values):
    return readings(spark, tables("sf0.001")).limit(1).drop("operador_responsavel").crossJoin(
        spark.createDataFrame([(v,) for v in values], "operador_responsavel string"))


def test_pseudonyms_are_keyed_digests_of_folded_names(spark):
    rows = names(spark, "Ana Élis", " ANA ÉLIS ", "Ana Elis", "Ana  Élis", "", None)
    for secret in (SECRET, "x" * 100):
        got = [r.operador_pseudonimo for r in mask_operators(rows, secret).collect()]
        digest = lambda name: hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()
        assert got == [digest("ana élis"), digest("ana élis"), digest("ana elis"), digest("ana  élis"), digest(""), None]
    with pytest.raises(ValueError):
        mask_operators(rows, "")


def test_plans_do_not_show_the_secret(spark):
    df = mask_operators(names(spark, "Ana"), SECRET)
    df.collect()
    plan = df._jdf.queryExecution().toString()
    pads = [bytes(b ^ pad for b in SECRET.encode()) for pad in (0x36, 0x5C)]
    for text in (SECRET, *[p.hex() for p in pads], *[p.decode() for p in pads]):
        assert text not in plan and text.upper() not in plan


def test_export_keeps_every_row_and_no_name(spark, scratch):
    silver, path = readings(spark, tables("odd")), scratch("masked")
    export_masked(silver, path, SECRET)
    got = read_masked(spark, path)
    assert rows_of(got.drop("operador_pseudonimo").collect()) == rows_of(silver.drop("operador_responsavel").collect())
    pairs = silver.select(F.lower(F.trim("operador_responsavel")).alias("n")).distinct().count()
    assert got.select("operador_pseudonimo").distinct().count() == pairs
    assert "operador_responsavel" not in spark.read.parquet(path).columns
