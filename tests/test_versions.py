"""Versions of gold: whole builds, one switch, and the way back."""

import pytest
from pyspark.sql import functions as F

from aquaflux.plans.gold_jobs import gold_versions, publish_gold
from aquaflux.plans.tables import daily_gold, readings
from aquaflux.sources.layers import write_silver
from aquaflux.sources.versions import VersionedTable
from aquaflux.schemas import GOLD_PARTITIONS, GOLD_SCHEMA
from tests.conftest import rows_of, tables


def test_versions_are_whole_and_can_be_set_back(spark, scratch):
    gold = VersionedTable(spark, "gold_of_test", scratch("gold"), GOLD_SCHEMA, GOLD_PARTITIONS)
    assert gold.current() is None and gold.versions() == []
    first = daily_gold(spark, tables("odd"))
    second = first.where("total_leituras > 3")
    assert [gold.publish(first), gold.publish(second)] == [1, 2]
    reader = spark.newSession()
    assert reader.table("gold_of_test").count() == second.count()
    broken = first.withColumn("total_leituras", F.raise_error(F.lit("made up for the test")).cast("bigint"))
    with pytest.raises(Exception, match="made up for the test"):
        gold.publish(broken)
    assert gold.current() == 2 and gold.versions() == [1, 2] and reader.table("gold_of_test").count() == second.count()
    gold.make_current(1)
    assert rows_of(reader.table("gold_of_test").collect()) == rows_of(first.collect())
    assert rows_of(gold.read(2).collect()) == rows_of(second.collect())
    last = gold.publish(second)
    assert last > 2
    counts = {(r.version, r.is_current): r["count"] for r in gold.history().groupBy("version", "is_current").count().collect()}
    assert counts == {(1, False): first.count(), (2, False): second.count(), (last, True): second.count()}
    with pytest.raises(ValueError):
        gold.make_current(last + 1)


def test_publishing_without_silver_changes_nothing(spark, scratch):
    root = scratch("gold")
    assert publish_gold(spark, scratch("silver"), root) is None
    silver = scratch("silver")
    write_silver(readings(spark, tables("sf0.001")), silver)
    number = publish_gold(spark, silver, root)
    assert gold_versions(spark, root).current() == number
