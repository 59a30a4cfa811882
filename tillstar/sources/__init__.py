"""Data sources and sinks: CSV files, Parquet datasets, the catalog and databases."""
