"""Ingestion of delivered files into the fact table, and checks that report how the import handles them."""
