"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(value: Column, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def frequent_items(value: Column, one_in: int) -> Column:
    """Return (value, estimated count) pairs, including every value with a frequency above ``1 / one_in``.

    Uses a fixed-size sketch whose estimation error is less than a third of that threshold.
    """
    return F.call_function("approx_top_k", value, F.lit(one_in), F.lit(10 * one_in))
