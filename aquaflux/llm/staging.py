"""Intermediate tables of the corpus operators, written to the session's shared folder.

A table that several later steps read is written once and read back, so a
lost executor re-reads files instead of repeating the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquaflux.session import remove_own_folder, work_dir


class Staging:
    """The staged tables of one run; ``clear`` removes those no longer needed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table to the shared folder and return it read back from there."""
        path = work_dir(self.spark, name)
        df.write.parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._paths.add(path)
        staged._staged_path = path
        return staged

    def clear(self, *tables: DataFrame) -> None:
        """Remove staged tables whose readers have all finished."""
        for df in tables:
            path = getattr(df, "_staged_path", None)
            if path in self._paths:
                self._paths.remove(path)
                remove_own_folder(self.spark, path)
