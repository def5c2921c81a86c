"""Completeness metrics and reports for mandatory fields."""
