"""Percentages and normalised scores. Division by zero returns null."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def percentage(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(100.0 * numerator, denominator)


def rounded_percentage(numerator: Column, denominator: Column, places: int) -> Column:
    """Compute a percentage with half-to-even rounding, e.g. 1 of 32 is 3.12.

    Scaling before the single division keeps ties exactly representable in floating point.
    """
    scale = 10**places
    return F.rint(F.try_divide(100.0 * scale * numerator, denominator)) / scale


def min_max_score(value: Column, window: WindowSpec) -> Column:
    """Min-max normalise a value to [0, 1] over the window, returning null if all values are equal."""
    min_value = F.min(value).over(window)
    return F.try_divide(value - min_value, F.max(value).over(window) - min_value)
