"""Outlier detection for numeric fields, based on the interquartile range (IQR)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.decimals import sign_of_sum, sort_key
from graftwatch.functions.text import NUMBER_PATTERN, parse_number
from graftwatch.model import DOCUMENT_KEY, NUMBER_TYPE
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.operators.ranking import compute_exact_quantiles
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.scratch import stage

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def filter_numeric_facts(facts: DataFrame, field_metadata: DataFrame) -> DataFrame:
    """Return facts with a numeric value in a field that at least one metadata row declares numeric."""
    numeric_fields = field_metadata.filter(F.col("field_type") == NUMBER_TYPE).select(
        "field_name"
    )
    numeric_field_facts = facts.join(
        broadcast_if_small(numeric_fields), "field_name", "semi"
    )
    return numeric_field_facts.filter(F.col("field_value").rlike(NUMBER_PATTERN))


def find_numeric_outliers(
    facts: DataFrame, field_metadata: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return distinct measurements more than ``iqr_multiplier`` IQRs below their field's Q1 or above its Q3.

    Quartiles and comparisons are exact at any precision, so a value exactly on a Tukey fence is not an outlier.
    """
    value = F.col("field_value")
    measurements = filter_numeric_facts(facts, field_metadata).select(
        *DOCUMENT_KEY, "field_name", value
    )
    histogram = (
        measurements.distinct()
        .groupBy("field_name", value)
        .count()
        .withColumn("number", sort_key(value))
    )
    quartiles = stage(
        compute_exact_quantiles(histogram, ["field_name"], "number", "count", QUARTILES)
    )

    def compare_to_fence(quartile: str, opposite_quartile: str) -> Column:
        """Return the sign of the value minus ``quartile + iqr_multiplier * (quartile - opposite_quartile)``."""
        factors = {quartile: -1 - iqr_multiplier, opposite_quartile: iqr_multiplier}
        terms = [
            (factor, F.col(name)["text"], F.col(name)["nearest"])
            for name, factor in factors.items()
        ]
        return sign_of_sum([(1, value, F.col("nearest")), *terms])

    outlier_side = F.when(compare_to_fence("q1", "q3") < 0, "low").when(
        compare_to_fence("q3", "q1") > 0, "high"
    )
    with_quartiles = with_columns_evaluated_once(
        measurements, nearest=parse_number(value)
    ).join(broadcast_if_small(quartiles), "field_name")
    return (
        with_columns_evaluated_once(with_quartiles, side=outlier_side)
        .filter(F.col("side").isNotNull())
        .select(
            *measurements.columns,
            *(F.col(name)["nearest"].alias(name) for name in QUARTILES),
            "side"
        )
        .distinct()
    )
