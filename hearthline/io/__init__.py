"""Full and incremental reads and writes of Parquet and CSV tables."""
