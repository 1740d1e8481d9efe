"""Storage of the layers: bronze JSON lines, silver and gold Parquet, the
stored model, and SQL names over them."""
