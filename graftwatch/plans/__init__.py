"""Cohort pipelines, with one package per subject area.

Each package contains modules of DataFrame transformations. In addition, ``jobs`` persists results,
``queries`` provides entry points that take ``(spark, data_dir)``, and ``sql`` holds an independent
reference implementation of each result for the tests.
"""
