"""Propose repairs for unparseable or implausible transplant and visit dates.

The reference date is the document's entry date, falling back to its first export date. An event precedes
it, usually by only a few days. The first method that yields a date is used:

``redelivered``
    Another delivery of the same document has a valid date.
``respelled``
    The text is an unambiguous date in a format that the reports do not accept.
``typo``
    Swapping day and month, or correcting the year, gives a date shortly before the entry.
``month_only``
    The text gives a month shortly before the entry, but no valid day. The most likely day is imputed.
``entry_date``
    The text is unusable. Falls back to the entry date minus the cohort's median entry delay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import parse_date_by_patterns, entry_date, nearest_date
from graftwatch.model import DOCUMENT_KEY
from graftwatch.operators.joins import null_safe_join, join_skewed
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.scratch import stage

# Regex prefixes of the German month names, in calendar order.
MONTH_NAMES = (
    "jan",
    "feb",
    "m(?:är|aer|rz)",
    "apr",
    "mai",
    "jun",
    "jul",
    "aug",
    "sep",
    "okt",
    "nov",
    "dez",
)

MAX_DAYS_AHEAD = 7
"""Tolerance for future dates, since a date may be entered a few days in advance."""

MAX_DAYS_BACK = 30 * 365
"""Older dates are treated as placeholders, such as 01.01.1900."""

RECENT_DAYS = 180
"""An inferred date is accepted only if it is at most this many days before the reference date."""

_FIELD_KEY = [*DOCUMENT_KEY, "event_kind"]


def propose_date_repairs(events: DataFrame) -> DataFrame:
    """Return one row per document and invalid date string, with its ``problem``, ``proposed_date`` and ``method``."""
    date_values = stage(
        events.filter(F.col("field_value").isNotNull())
        .groupBy(*_FIELD_KEY, "field_value")
        .agg(
            F.min("event_date").alias("event_date"),
            F.max(entry_date(F.col("recorded_on"))).alias("entered"),
            F.min("export_date").alias("first_export"),
        )
        .withColumn("known_by", F.coalesce("entered", "first_export"))
        .withColumn("problem", _classify_date_problem(F.col("event_date")))
    )
    valid_dates = date_values.filter(F.col("problem").isNull())
    median_delay = (
        valid_dates.agg(
            F.percentile_approx(F.datediff("entered", "event_date"), 0.5)
        ).first()[0]
        or 0
    )
    redelivered = valid_dates.groupBy(*_FIELD_KEY).agg(
        F.max(F.struct("first_export", "event_date"))["event_date"].alias("redelivered")
    )

    expected_date = F.date_sub("known_by", median_delay)
    repair_exprs = {
        "respelled": _parse_alternate_formats(F.trim("field_value")),
        "typo": _correct_typo(F.trim("field_value"), expected_date),
        "month_only": _impute_day_of_month(F.trim("field_value"), expected_date),
        "entry_date": F.date_sub("entered", median_delay),
    }
    methods = ["redelivered", *repair_exprs]
    invalid_dates = null_safe_join(
        date_values.filter(F.col("problem").isNotNull()),
        redelivered,
        _FIELD_KEY,
        "left",
    )
    return with_columns_evaluated_once(invalid_dates, **repair_exprs).select(
        *_FIELD_KEY,
        "field_value",
        "problem",
        F.coalesce(*methods).alias("proposed_date"),
        F.coalesce(
            *(F.when(F.col(method).isNotNull(), method) for method in methods)
        ).alias("method"),
    )


def apply_date_repairs(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace invalid event dates with their proposed dates. Filter ``repairs`` to choose which methods apply."""
    join_keys = [*_FIELD_KEY, "field_value"]
    joined = join_skewed(
        events, repairs.select(*join_keys, "proposed_date"), join_keys, "left"
    )
    return joined.withColumn(
        "event_date", F.coalesce("proposed_date", "event_date")
    ).drop("proposed_date")


def _classify_date_problem(day: Column) -> Column:
    days_back = F.datediff("known_by", day)
    return (
        F.when(day.isNull(), "unreadable")
        .when(
            (days_back < -MAX_DAYS_AHEAD)
            | (F.datediff(day, "first_export") > MAX_DAYS_AHEAD),
            "future",
        )
        .when(days_back > MAX_DAYS_BACK, "too_old")
    )


def _is_recent(day: Column) -> Column:
    return F.datediff("known_by", day).between(0, RECENT_DAYS)


def _parse_alternate_formats(text: Column) -> Column:
    month_name_patterns = [
        (rf"(?iu)([0-9]{{1,2}})\.? *{name}\p{{L}}*\.? *([0-9]{{4}})", f"$2-{number}-$1")
        for number, name in enumerate(MONTH_NAMES, 1)
    ]
    parsed_date = parse_date_by_patterns(
        text,
        (r"([0-9]{4})[./-]([0-9]{1,2})[./-]([0-9]{1,2})(?:[ T].*)?", "$1-$2-$3"),
        (
            r"[^0-9]*([0-9]{1,2})[.,/ -]+([0-9]{1,2})[.,/ -]+([0-9]{4})(?![0-9]).*",
            "$3-$2-$1",
        ),
        (r"([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
        *month_name_patterns,
    )
    # Filter a single-element array to avoid repeating the long parse expression in each condition.
    return F.get(
        F.filter(
            F.array(parsed_date),
            lambda candidate: _classify_date_problem(candidate).isNull()
            & (F.year(candidate) > 0),
        ),
        0,
    )


def _correct_typo(text: Column, expected_date: Column) -> Column:
    """Correct a swapped day and month, or a year off by one or by one keystroke. Placeholder years do not qualify."""
    normalized = F.regexp_replace(
        text, r"\A([0-9]{2})([0-9]{2})([0-9]{4})\z", "$1.$2.$3"
    )
    day, month, raw_year = (
        F.regexp_extract(
            normalized, r"\A([0-9]{1,2})[./ -]([0-9]{1,2})[./ -]([0-9]{2,5})\z", group
        )
        for group in (1, 2, 3)
    )
    full_year = F.when(
        F.length(raw_year) == 2, F.concat(F.lit("20"), raw_year)
    ).otherwise(raw_year)

    def with_corrected_year(year: Column) -> Column:
        is_typo = (F.levenshtein(full_year, year.cast("string")) == 1) | (
            F.abs(full_year.try_cast("int") - year) == 1
        )
        return F.when(is_typo, F.concat_ws("-", year, month, day))

    swapped = F.concat_ws("-", full_year, day, month)
    candidates = (
        swapped,
        with_corrected_year(F.year("known_by")),
        with_corrected_year(F.year("known_by") - 1),
    )
    return nearest_date(
        F.filter(F.array(*(iso.try_cast("date") for iso in candidates)), _is_recent),
        expected_date,
    )


def _impute_day_of_month(text: Column, expected_date: Column) -> Column:
    month_start = parse_date_by_patterns(
        text, (r"(?:[0-9xX?]{1,2}[./ -])?([0-9]{1,2})[./ -]([0-9]{4})", "$2-$1-1")
    )
    imputed_date = F.greatest(
        month_start, F.least(F.last_day(month_start), expected_date)
    )
    return F.when(
        F.col("event_date").isNull()
        & month_start.isNotNull()
        & _is_recent(imputed_date),
        imputed_date,
    )
