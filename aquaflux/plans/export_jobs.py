"""Silver for analysts: operators' names give way to pseudonyms that stay the same from run to run."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflux.schemas import SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA
from aquaflux.session import use_utc

NAME, PSEUDONYM = "operador_responsavel", "operador_pseudonimo"
MASKED_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != NAME) + (PSEUDONYM,)
_MASKED_SCHEMA = T.StructType([f for f in SILVER_SCHEMA if f.name != NAME] + [T.StructField(PSEUDONYM, T.StringType())])


def keyed_digest(spark: SparkSession, text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text as 64 hexadecimal digits; null for null.

    The key reaches the query as a row of data, not as a constant, so plans and
    logs of the query do not show it.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner = F.sha2(F.concat(pads.select("inner").scalar(), text.cast("binary")), 256)
    return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(inner)), 256)


def mask_operators(silver: DataFrame, secret: str) -> DataFrame:
    """Silver without operator names; ``operador_pseudonimo`` tells operators apart.

    Names that differ only in letter case or in spaces around them have one
    pseudonym. It depends on the name and the secret alone: without the secret
    nobody can compute it, and another secret gives others.
    """
    digest = keyed_digest(silver.sparkSession, F.lower(F.trim(NAME)), secret)
    return silver.withColumn(PSEUDONYM, digest).select(*MASKED_COLUMNS)


def export_masked(silver: DataFrame, path: str, secret: str) -> None:
    """Write masked silver to a new folder, partitioned by estado, ano and mes."""
    use_utc(silver.sparkSession)
    rows = mask_operators(silver, secret).hint("rebalance", *SILVER_PARTITIONS)
    rows.write.mode("errorifexists").partitionBy(*SILVER_PARTITIONS).parquet(path)


def read_masked(spark: SparkSession, path: str) -> DataFrame:
    """An export read back with declared column types."""
    return spark.read.schema(_MASKED_SCHEMA).parquet(path).select(*MASKED_COLUMNS)
