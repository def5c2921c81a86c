"""Exact sorting and comparison of arbitrary-precision decimal strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from graftwatch.functions.text import parse_number

# A floating-point sum has the correct sign if its magnitude exceeds this fraction of its terms' total magnitude.
_RELATIVE_TOLERANCE = 1e-12
_ABSOLUTE_TOLERANCE = 1e-300


def sort_key(text: Column) -> Column:
    """Build a struct that sorts in numeric order and includes the ``nearest`` double and the original ``text``."""
    integer = _integer_part(text)
    fraction = _fractional_part(text)
    digits = F.concat(integer, fraction)
    # Negative numbers sort by nines' complement. The "~" suffix sorts them after longer numbers with the same prefix.
    complement = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.struct(
        parse_number(text).alias("nearest"),
        (_sign(text) * (F.length(integer) + 1)).alias("magnitude"),
        F.when(text.startswith("-"), complement).otherwise(digits).alias("digits"),
        text.alias("text"),
    )


def sign_of_sum(terms: Sequence[tuple[int, Column, Column]]) -> Column:
    """Return the sign (-1, 0 or 1) of a weighted sum of ``(integer factor, text, nearest double)`` terms.

    Uses doubles when rounding cannot affect the sign, and falls back to exact left-to-right digit arithmetic.
    """
    approx_sum = sum(factor * approx for factor, _, approx in terms)
    error_bound = (
        sum(F.abs(factor * approx) for factor, _, approx in terms) * _RELATIVE_TOLERANCE
        + _ABSOLUTE_TOLERANCE
    )

    int_width, frac_width = (
        F.greatest(F.lit(1), *(F.length(get_part(text)) for _, text, _ in terms))
        for get_part in (_integer_part, _fractional_part)
    )
    padded = (
        F.concat(
            F.lpad(_integer_part(text), int_width, "0"),
            F.rpad(_fractional_part(text), frac_width, "0"),
        )
        for _, text, _ in terms
    )
    digits_by_place = F.arrays_zip(
        *(F.split(digits, "").alias(f"digit_{n}") for n, digits in enumerate(padded))
    )
    # Once the accumulator reaches this magnitude, the remaining digits cannot flip its sign, so it can be clamped.
    clamp_limit = sum(abs(factor) for factor, _, _ in terms)

    def accumulate_digits(acc: Column, place_digits: Column) -> Column:
        digit_sum = sum(
            factor * _sign(text) * place_digits[f"digit_{n}"].cast("int")
            for n, (factor, text, _) in enumerate(terms)
        )
        return F.least(
            F.greatest(acc * 10 + digit_sum, F.lit(-clamp_limit)), F.lit(clamp_limit)
        )

    clamped_sum = F.aggregate(digits_by_place, F.lit(0), accumulate_digits)
    return F.signum(
        F.when(
            ~F.isnan(approx_sum) & (F.abs(approx_sum) > error_bound), approx_sum
        ).otherwise(clamped_sum)
    )


def _sign(text: Column) -> Column:
    return F.when(text.startswith("-"), -1).otherwise(1)


def _integer_part(text: Column) -> Column:
    return F.regexp_extract(text, r"\A-?0*+([0-9]*)", 1)


def _fractional_part(text: Column) -> Column:
    return F.rtrim(F.regexp_extract(text, "[.,]([0-9]*)", 1), F.lit("0"))
