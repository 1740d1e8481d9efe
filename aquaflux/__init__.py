"""Water-utility telemetry lakehouse on Spark.

Lands broker messages as bronze JSON lines, flattens, types and deduplicates
them into a partitioned silver Parquet layer, rolls silver up into a daily gold
layer, exposes detail, KPI, maintenance-alert and leak-risk views through Spark
SQL, and scores every reading against K-means operating profiles.

Subpackages:

* ``functions`` - column expressions (parsing, alert flags, exact rounding).
* ``sources`` - bronze, silver, gold and model storage; catalog registration.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - jobs and reports over the tables, one function per question.
* ``streaming`` - Structured Streaming versions of landing, loading and rollups.
"""

__all__ = ["schemas"]
