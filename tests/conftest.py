import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aquaflux-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("aquaflux-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    from aquaflux.session import work_dir

    return lambda name: work_dir(spark, name)


def tables(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("meter_messages", "meter_readings", "unit_daily_summary", "risk_model"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(scale)}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(result) -> list:
    return sorted((tuple(norm(x) for x in r) for r in result), key=repr)
