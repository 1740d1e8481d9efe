"""The command-line jobs, run in the test session on made-up bronze lines."""

import os

from aquaflux.cli import _parser, run
from aquaflux.sources.layers import read_gold
from tests.test_layers import EDGE_LINES, land


def test_jobs_in_sequence(spark, scratch):
    bronze = land(scratch("bronze"), {"2024/01/31/b.json": EDGE_LINES})
    silver, gold, models = scratch("silver"), scratch("gold"), scratch("models")
    out = run(_parser().parse_args(["load-silver", "--bronze", bronze, "--silver", silver, "--as-of", "2024-02-03"]), spark)
    assert (out["bronze_lines"], out["unique_events"], out["appended"]) == (8, 6, 6)
    again = run(_parser().parse_args(["load-silver", "--bronze", bronze, "--silver", silver]), spark)
    assert again["appended"] == 0
    built = run(_parser().parse_args(["build-gold", "--silver", silver, "--gold", gold]), spark)
    assert (built["skipped"], built["silver_rows"], built["gold_rows"]) == (False, 6, 4)
    refreshed = run(_parser().parse_args(["refresh-gold", "--silver", silver, "--gold", gold, "--load-date", "2024-02-03"]), spark)
    assert refreshed["gold_rows"] == 4 and read_gold(spark, gold).count() == 4
    trained = run(_parser().parse_args(["train-model", "--silver", silver, "--models", models]), spark)
    assert sum(trained["cluster_sizes"].values()) == 6
    assert os.path.isdir(trained["model"].replace("file:", ""))
    missing = run(_parser().parse_args(["build-gold", "--silver", scratch("none"), "--gold", gold]), spark)
    assert missing["skipped"] and read_gold(spark, gold).count() == 4
    full = run(_parser().parse_args(
        ["refresh", "--bronze", bronze, "--silver", silver, "--gold", gold, "--models", models, "--as-of", "2024-02-05"]), spark)
    assert (full["appended"], full["gold_rows"], full["kpi_rows"]) == (0, 4, 4)
    assert spark.table("telemetry_silver").count() == 6
    assert spark.sql("SELECT count(*) FROM vw_predicao_risco_vazamento").first()[0] == 6


def test_modified_after_and_training(spark, scratch):
    import datetime as dt
    import time

    bronze = land(scratch("bronze"), {"old.json": EDGE_LINES[:4]})
    time.sleep(1.2)
    cut = dt.datetime.now(dt.timezone.utc).isoformat()
    time.sleep(1.2)
    land(bronze, {"new.json": EDGE_LINES[4:]})
    silver, models = scratch("silver"), scratch("models")
    out = run(_parser().parse_args(["load-silver", "--bronze", bronze, "--silver", silver, "--modified-after", cut]), spark)
    assert (out["bronze_lines"], out["appended"]) == (4, 3)
    trained = run(_parser().parse_args(["train-model", "--silver", silver, "--models", models]), spark)
    assert sum(trained["cluster_sizes"].values()) == 3
