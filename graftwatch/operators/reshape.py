"""Long-to-wide pivots. Output columns are declared up front, so the schema never depends on the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import sum_where

TOTAL = "Total"


def build_pivot_conditions(
    pivot_col: str, categories: Sequence[str]
) -> dict[str, Column]:
    """Map output columns to predicates: one per lowercased category, and ``unknown_<pivot_col>`` for the rest."""
    value = F.col(pivot_col)
    is_known = F.coalesce(value.isin(list(categories)), F.lit(False))
    return {category.lower(): value == category for category in categories} | {
        f"unknown_{pivot_col}": ~is_known
    }


def crosstab(
    counts: DataFrame,
    row_col: str,
    pivot_col: str,
    categories: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Pivot the counts ``n`` using ``build_pivot_conditions``, adding a ``total`` column and a total row.

    Each ``within`` group gets its own total row; without ``within`` there is one even for empty input.
    ``is_total`` distinguishes it from a data row with the same label.
    """
    conditions = build_pivot_conditions(pivot_col, categories) | {"total": F.lit(True)}
    sum_exprs = [
        sum_where(F.col("n"), condition).alias(name)
        for name, condition in conditions.items()
    ]
    details = counts.groupBy(*within, row_col).agg(
        F.lit(False).alias("is_total"), *sum_exprs
    )
    totals = counts.groupBy(*within).agg(
        F.lit(TOTAL).alias(row_col), F.lit(True).alias("is_total"), *sum_exprs
    )
    return details.unionByName(totals)


def pivot_unique(
    df: DataFrame, keys: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the unique non-null value of each expression in ``value_exprs``.

    If an expression has several distinct values for a key, its column is null and ``has_conflict``
    is true.
    """
    unique_values = [
        F.when(F.min(expr) == F.max(expr), F.min(expr)).alias(name)
        for name, expr in value_exprs.items()
    ]
    conflicts = F.array(
        *(~F.min(expr).eqNullSafe(F.max(expr)) for expr in value_exprs.values())
    )
    return df.groupBy(*keys).agg(
        *unique_values, F.array_contains(conflicts, True).alias("has_conflict")
    )
