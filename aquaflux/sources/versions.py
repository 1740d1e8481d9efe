"""Versions of a table: each build lies in a folder of its own, and one name leads to the current one.

A build is written and registered completely before the name changes, in a
single change of the catalog. Readers see one whole version at any time, a
build that fails changes nothing for them, and an earlier version comes back
without being built again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflux.session import list_folders
from aquaflux.sources.catalog import register_table


class VersionedTable:
    """The versions of one table under ``root``, readable in SQL as ``name``.

    Version n has its files in ``<root>/version-<n>`` and is a table of its own,
    ``<name>_v<n>``; ``name`` is a view of the current one.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.schema, self.partition_by = schema, partition_by

    def versions(self) -> list[int]:
        """Published versions, oldest first."""
        tables = self.spark.sql(f"SHOW TABLES LIKE '{self.name}_v*'").collect()
        found = (re.fullmatch(re.escape(self.name) + r"_v(\d+)", r.tableName) for r in tables)
        return sorted(int(m[1]) for m in found if m)

    def current(self) -> int | None:
        """The version that ``name`` leads to; None before the first publication."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        text = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}["View Text"]
        return int(re.search(r"_v(\d+)$", text.strip())[1])

    def publish(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new version and make it the current one; returns its number.

        Folders of builds that failed are left alone and their numbers not used again.
        """
        used = [int(m[1]) for m in (re.fullmatch(r"version-(\d+)", f) for f in list_folders(self.spark, self.root)) if m]
        number = max([0, *used, *self.versions()]) + 1
        path = f"{self.root}/version-{number}"
        columns = rows.select(*self.schema.fieldNames())
        if self.partition_by:
            columns = columns.hint("rebalance", *self.partition_by)
        writer = columns.write.mode("errorifexists")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(path)
        register_table(self.spark, f"{self.name}_v{number}", path, self.schema, self.partition_by)
        self.make_current(number)
        return number

    def make_current(self, number: int) -> None:
        """Lead ``name`` to a published version, in one change of the catalog."""
        if number not in self.versions():
            raise ValueError(f"{self.name} has no version {number}")
        columns = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {self.name}_v{number}")

    def read(self, number: int | None = None) -> DataFrame:
        """One version's rows; by default the current one's."""
        return self.spark.table(self.name if number is None else f"{self.name}_v{number}").select(*self.schema.fieldNames())

    def history(self) -> DataFrame:
        """The rows of all versions with their ``version`` and whether it is the current one (``is_current``)."""
        current, out = self.current(), None
        for number in self.versions():
            rows = self.read(number).select(F.lit(number).alias("version"), "*", F.lit(number == current).alias("is_current"))
            out = rows if out is None else out.union(rows)
        if out is None:
            raise ValueError(f"{self.name} has no versions")
        return out
