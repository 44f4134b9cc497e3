"""Data sources and sinks: topics, Parquet folders, the catalog and databases."""
