"""Data sources and sinks: input tables, export folders, partitioned Parquet and the catalog."""
