"""Data sources and sinks: export folders, landed Parquet tables and persisted table sets."""
