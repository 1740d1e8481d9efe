"""Silver and gold Parquet layers.

Silver is appended under ``estado=/ano=/mes=`` directories; gold is replaced
wholly under ``estado=`` directories. Both are read back with declared
schemas, so partition values keep their declared types ('03' stays text).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aquaflux.schemas import (
    GOLD_COLUMNS,
    GOLD_PARTITIONS,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
)
from aquaflux.session import has_data_files


class MissingLayer(Exception):
    """A layer's folder is missing or holds no data files."""


def read_layer(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False) -> DataFrame | None:
    """Read a partitioned Parquet layer with a declared schema.

    Partition columns are recovered from directory names with the declared
    types; the default partition reads back as null. With ``missing_ok``, a
    missing folder or one without data files returns None; any other failure
    is raised.
    """
    if missing_ok and not has_data_files(spark, path):
        return None
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND":
            return None
        raise


def read_silver(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """Silver with its 17 columns, partition columns included."""
    df = read_layer(spark, path, SILVER_SCHEMA, missing_ok)
    return None if df is None else df.select(*SILVER_COLUMNS)


def read_gold(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """Gold with its 14 columns, ``estado`` recovered from directory names."""
    df = read_layer(spark, path, GOLD_SCHEMA, missing_ok)
    return None if df is None else df.select(*GOLD_COLUMNS)


def write_silver(df: DataFrame, path: str) -> None:
    """Append rows to silver under ``estado/ano/mes`` partitions.

    Rows are rebalanced by partition columns first, so each task writes few
    partitions (few files per partition) while adaptive execution still
    splits a hot partition over several tasks. Existing files are untouched.
    """
    (
        df.select(*SILVER_COLUMNS)
        .hint("rebalance", *SILVER_PARTITIONS)
        .write.mode("append")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def overwrite_silver_partitions(df: DataFrame, path: str, dealt: bool = False) -> None:
    """Replace only the ``estado/ano/mes`` partitions present in ``df``, which may read them.

    All new files are complete before the first partition is replaced. With
    ``dealt``, few tasks of ``df`` hold each partition already.
    """
    rows = df.select(*SILVER_COLUMNS)
    (
        (rows if dealt else rows.hint("rebalance", *SILVER_PARTITIONS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def empty_partitions(rows: DataFrame) -> None:
    """Replace the partitions of silver that hold ``rows`` with ones without rows.

    ``rows`` selects whole partitions of a silver layer as read from its files.
    """
    spark = rows.sparkSession
    paths = spark.sparkContext._jvm.org.apache.spark.paths.SparkPath
    nothing = spark.createDataFrame([], T.StructType([f for f in SILVER_SCHEMA if f.name not in SILVER_PARTITIONS]))
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]+$", 1)
    for (url,) in rows.select(folder).distinct().collect():
        nothing.write.mode("overwrite").parquet(paths.fromUrlString(url).toPath().toString())


def write_gold(df: DataFrame, path: str) -> None:
    """Replace the whole gold table, partitioned by ``estado``.

    Static overwrite: partitions absent from the new result disappear.
    """
    (
        df.select(*GOLD_COLUMNS)
        .hint("rebalance", *GOLD_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*GOLD_PARTITIONS)
        .parquet(path)
    )


def overwrite_gold_partitions(df: DataFrame, path: str) -> None:
    """Replace only the ``estado`` partitions present in ``df``."""
    (
        df.select(*GOLD_COLUMNS)
        .hint("rebalance", *GOLD_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*GOLD_PARTITIONS)
        .parquet(path)
    )


@dataclass
class LayerCounts:
    """Row counts a load or build reports."""

    read: int = 0
    unique: int = 0
    written: int = 0
    skipped: bool = False
