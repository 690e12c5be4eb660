"""Data sources and sinks: CSV input files, Parquet exports and the table store."""
