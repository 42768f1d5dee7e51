"""Output sinks: Parquet tables, message topics and the console."""
