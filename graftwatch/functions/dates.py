"""Column expressions for day-first date parsing, week boundaries and visit windows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_DAY_MONTH_PATTERN = "([0-9]{1,2})[./ -]([0-9]{1,2})[./ -]"

# Accepted formats for dates entered in forms, as (regex, year-month-day replacement) pairs.
_FORM_DATE_FORMATS = (
    (f"{_DAY_MONTH_PATTERN}{_YEAR_PATTERN}", "$3-$2-$1"),
    (f"{_DAY_MONTH_PATTERN}(69|[7-9][0-9])", "19$3-$2-$1"),
    (f"{_DAY_MONTH_PATTERN}([0-9][0-9])", "20$3-$2-$1"),
    (f"([0-9][0-9])([0-9][0-9]){_YEAR_PATTERN}", "$3-$2-$1"),
)


def parse_date_by_patterns(text: Column, *formats: tuple[str, str]) -> Column:
    """Parse a date using the first (regex, year-month-day replacement) pair that matches the entire string.

    Returns null if no pattern matches or the date is invalid, regardless of the session's ANSI and parser settings.
    """
    iso_date = F.when(text.isNull(), text)
    for pattern, replacement in formats:
        anchored_pattern = rf"(?s)\A{pattern}\z"
        iso_date = iso_date.when(
            text.rlike(anchored_pattern),
            F.regexp_replace(text, anchored_pattern, replacement),
        )
    return iso_date.try_cast("date")


def parse_form_date(text: Column) -> Column:
    """Parse a form date: ``ddmmyyyy``, or day, month and year separated by ``.``, ``/``, ``-`` or a space.

    Two-digit years 69-99 map to the 1900s, and 00-68 to the 2000s.
    """
    return parse_date_by_patterns(F.trim(text), *_FORM_DATE_FORMATS)


def entry_date(text: Column) -> Column:
    """Parse a data-entry date: ``day.month.year`` with a four-digit year. Any trailing time is ignored."""
    return parse_date_by_patterns(
        text, (rf"([0-9]{{1,2}})\.([0-9]{{1,2}})\.{_YEAR_PATTERN}.*", "$3-$2-$1")
    )


def parse_folder_date(name: Column) -> Column:
    """Parse the first run of digits in a folder name, returning null unless it is exactly a valid ``yyyymmdd``."""
    return parse_date_by_patterns(
        name, (f"[^0-9]*{_YEAR_PATTERN}([0-9][0-9])([0-9][0-9])(?![0-9]).*", "$1-$2-$3")
    )


def week_start(day: Column) -> Column:
    """Return the Sunday on or before the given date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def nearest_date(dates: Column, target: Column) -> Column:
    """Return the date in the array closest to ``target``, or null if there is none. Ties go to the earlier date."""
    candidates = F.transform(
        dates,
        lambda day: F.struct(
            F.abs(F.datediff(day, target)).alias("distance"), day.alias("day")
        ),
    )
    return F.array_min(candidates)["day"]


@dataclass(frozen=True, eq=False)
class VisitWindow:
    """The inclusive date range in which a visit counts towards a milestone."""

    tx_date: Column
    months: Column | int
    tolerance_days: Column | int

    @property
    def target(self) -> Column:
        """The milestone date, clamped to the last day of the month if necessary."""
        return F.add_months(self.tx_date, self.months)

    @property
    def start(self) -> Column:
        return F.date_sub(self.target, self.tolerance_days)

    @property
    def end(self) -> Column:
        return F.date_add(self.target, self.tolerance_days)

    def holds(self, visit_date: Column) -> Column:
        return F.abs(F.datediff(visit_date, self.target)) <= self.tolerance_days

    def holds_any(self, visit_dates: Column) -> Column:
        return F.exists(visit_dates, self.holds)

    def is_due(self, cutoff: Column | date) -> Column:
        """Check whether the entire window falls between the transplant date and the cut-off."""
        return (self.start >= self.tx_date) & (self.end <= F.lit(cutoff))
