"""Persisted tables updated incrementally from a stream of Parquet files.

Centres can deliver documents years late, so the streams use no watermarks and never drop late data.
"""
