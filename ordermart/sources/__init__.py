"""Data sources and sinks: input tables, the order topic and Parquet storage."""
