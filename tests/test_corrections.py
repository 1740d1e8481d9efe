"""Merging corrected events into silver. All messages and places are made up for the tests."""

import datetime as dt
import glob
import os

import pytest

from aquaflux.plans import correction_jobs
from aquaflux.plans.correction_jobs import MergeCounts, merge_corrections
from aquaflux.plans.tables import messages, readings
from aquaflux.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from aquaflux.sources.layers import read_silver, write_silver
from tests.conftest import rows_of, tables
from tests.test_layers import event

UTC = dt.timezone.utc
AS_OF = dt.date(2025, 6, 1)


def message(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2025, 5, day, tzinfo=UTC), "x.json", value) for i, day, value in rows], MESSAGE_SCHEMA)


def stored(spark, *rows):
    """Silver rows of (event_id, time, state, flow)."""
    out = []
    for eid, time, state, flow in rows:
        out.append((eid, "HID-1", "u", "c", time, flow, None, None, None, None, "NORMAL", None, dt.date(2025, 3, 1),
                    time and time.year, time and f"{time.month:02}", state, time and f"{time.day:02}"))
    order = [0, 1, 2, 3, 15, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16]
    return spark.createDataFrame([tuple(r[i] for i in order) for r in out], SILVER_SCHEMA)


def files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_latest_version_replaces_all_rows_of_its_event(spark, scratch):
    march, april = dt.datetime(2025, 3, 5, tzinfo=UTC), dt.datetime(2025, 4, 5, tzinfo=UTC)
    path = scratch("silver")
    write_silver(stored(spark, ("a", march, "S o", 1.0), ("a", march, "S o", 1.0), ("b", april, "TT", 2.0), (None, april, "TT", 3.0),
                        (None, april, "TT", 3.0), ("other", march, None, 4.0), ("still", march, "ZZ", 5.0)), path)
    before = files(path)
    batch = message(
        spark, (1, 3, event("a", "2025-04-06T00:00:00Z", 7.0, "NORMAL")), (2, 2, event("a", "2025-04-07T00:00:00Z", 8.0, "NORMAL")),
        (3, 4, event("a", "bad", 9.0, "NORMAL")), (4, 4, event("new", "2025-05-06T00:00:00Z", 6.0, "NORMAL")),
        (5, 4, event(None, "2025-05-06T00:00:00Z", 6.0, "NORMAL")), (6, 4, "{"), (1, 3, event("a", "2025-04-06T00:00:00Z", 7.0, "NORMAL")))
    assert merge_corrections(spark, batch, path, AS_OF) == MergeCounts(inserted=1, replaced=1)
    rows = read_silver(spark, path).collect()
    assert sorted(((r.event_id, r.estado, r.mes, r.vazao_lps) for r in rows), key=repr) == sorted([
        ("a", "TT", "04", 7.0), ("b", "TT", "04", 2.0), (None, "TT", "04", 3.0), (None, "TT", "04", 3.0), ("other", None, "03", 4.0),
        ("still", "ZZ", "03", 5.0), ("new", "TT", "05", 6.0)], key=repr)
    assert {r.event_id for r in rows if r.data_processamento == AS_OF} == {"a", "new"}
    # partitions without a change keep their files
    assert {p: t for p, t in before.items() if "ZZ" in p or "HIVE" in p}.items() <= files(path).items()
    settled = files(path)
    assert merge_corrections(spark, batch.orderBy("message_id"), path, AS_OF) == MergeCounts()
    assert files(path) == settled


@pytest.mark.parametrize("scale", ["odd"])
def test_merging_twice_equals_merging_once(spark, scratch, scale):
    path = scratch("silver")
    write_silver(readings(spark, tables(scale)), path)
    first = merge_corrections(spark, messages(spark, tables(scale)), path, AS_OF)
    once = rows_of(read_silver(spark, path).collect())
    assert first.inserted and first.replaced
    assert merge_corrections(spark, messages(spark, tables(scale)), path, AS_OF) == MergeCounts()
    assert rows_of(read_silver(spark, path).collect()) == once


def test_merge_into_no_silver_inserts_everything(spark, scratch):
    path = scratch("silver")
    assert merge_corrections(spark, message(spark, (1, 1, "[]")), path, AS_OF) == MergeCounts()
    batch = message(spark, (1, 1, event("a", "2025-04-06T00:00:00Z", 7.0, "NORMAL")))
    assert merge_corrections(spark, batch, path, AS_OF) == MergeCounts(inserted=1)
    assert read_silver(spark, path).count() == 1


def test_rows_of_silver_move_once_and_only_to_be_rewritten(spark, scratch, monkeypatch):
    march = dt.datetime(2025, 3, 5, tzinfo=UTC)
    path = scratch("silver")
    write_silver(stored(spark, *[(f"e{i}", march, "TT", 1.0) for i in range(40)], *[(None, march, "TT", 2.0)] * 5), path)
    batch = message(spark, *[(i, 3, event(f"e{i}", "2025-03-06T00:00:00Z", 7.0, "NORMAL")) for i in range(0, 40, 4)],
                    (99, 3, event("e1", "2025-04-06T00:00:00Z", 7.0, "NORMAL")))
    plans, write = [], correction_jobs.overwrite_silver_partitions

    def overwrite(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(correction_jobs, "overwrite_silver_partitions", overwrite)
    monkeypatch.setattr(correction_jobs, "ROWS_PER_TASK", 10)  # so that several tasks share a partition
    assert merge_corrections(spark, batch, path, AS_OF) == MergeCounts(replaced=11)
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1 and "Join" not in plans[0] and "merged-partitions" not in plans[0]
    rows = read_silver(spark, path).collect()
    assert len(rows) == 45 and len({r.event_id for r in rows}) == 41
    assert {r.event_id for r in rows if r.vazao_lps == 7.0} == {"e1", *[f"e{i}" for i in range(0, 40, 4)]}
    assert {r.event_id for r in rows if r.mes == "04"} == {"e1"}
