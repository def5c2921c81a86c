"""Biobank sample inventory, patient matching and lineage."""
