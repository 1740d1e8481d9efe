"""Jobs over the layers and reports over the tables.

Jobs (``silver_jobs``, ``gold_jobs``, ``model_jobs``, ``refresh``) read and
write layer folders. Reports (``bronze_reports``, ``silver_reports``,
``gold_reports``, ``risk_reports``) take the folder that holds the tables as
Parquet files, one per table name, and return a DataFrame.
"""
