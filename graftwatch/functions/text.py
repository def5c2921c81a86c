"""Column expressions for parsing numbers and labels from strings."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:[.,][0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer, returning null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column, number_type: str = "double") -> Column:
    """Parse a number with an optional decimal point or decimal comma, returning null if invalid."""
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast(number_type),
    )


def null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    """Return the value if it is within the inclusive range, otherwise null."""
    return F.when(value.between(low, high), value)


def strip_leading_zeros(text: Column) -> Column:
    return F.regexp_replace(text, r"\A0+", "")


def first_match(
    text: Column,
    rules: Iterable[tuple[str, str]],
    predicate: Callable[[Column, Column], Column] = F.contains,
) -> Column:
    """Return the label of the first (substring, label) rule that satisfies ``predicate``, or null if none does."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for substring, label in rules:
        case_expr = case_expr.when(predicate(text, F.lit(substring)), label)
    return case_expr
