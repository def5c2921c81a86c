"""Plausibility and consistency checks on the delivered values."""
