"""Extract transplant and visit dates from the facts and aggregate them per enrolment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import VisitWindow, parse_form_date
from graftwatch.functions.facts import filter_enrolment_and_visit_facts
from graftwatch.model import (
    ENROLMENT_KEY,
    STATUS_CREATED,
    TRANSPLANT_DATE_FIELD,
    VISIT_DATE_FIELD,
)
from graftwatch.operators.rows import explode_literals, with_columns_evaluated_once
from graftwatch.study import Schedule


def is_transplant() -> Column:
    return F.col("event_kind") == TRANSPLANT_DATE_FIELD


def is_visit() -> Column:
    return F.col("event_kind") == VISIT_DATE_FIELD


def events(facts: DataFrame) -> DataFrame:
    """Extract the date fields from in-progress or finalised enrolment and visit forms.

    Adds ``event_kind`` and ``event_date``; the date is null where the value cannot be parsed.
    """
    field_name = F.col("field_name")
    date_fields = filter_enrolment_and_visit_facts(facts).filter(
        (F.col("status") > STATUS_CREATED)
        & (
            field_name.contains(TRANSPLANT_DATE_FIELD)
            | field_name.contains(VISIT_DATE_FIELD)
        )
    )
    with_kind = date_fields.withColumn(
        "event_kind",
        F.when(
            field_name.contains(TRANSPLANT_DATE_FIELD), TRANSPLANT_DATE_FIELD
        ).otherwise(VISIT_DATE_FIELD),
    )
    return with_columns_evaluated_once(
        with_kind, event_date=parse_form_date(F.col("field_value"))
    )


def get_transplant_dates(events: DataFrame) -> DataFrame:
    """Return each enrolment's earliest valid transplant date as ``tx_date``, omitting enrolments without one."""
    transplants = events.filter(is_transplant() & F.col("event_date").isNotNull())
    return transplants.groupBy(*ENROLMENT_KEY).agg(F.min("event_date").alias("tx_date"))


def build_timelines(events: DataFrame) -> DataFrame:
    """Return the earliest ``tx_date`` and sorted ``visit_dates`` for each enrolment with a valid event date.

    A single aggregation avoids joining transplants to visits and also supports streaming. Dates are
    deduplicated before the shuffle, so the set size is bounded by the date range, not the number of facts.
    Even a heavily skewed key, such as a placeholder patient, holds at most a few thousand dates.
    """
    event_date = F.col("event_date")
    return (
        events.filter(event_date.isNotNull())
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(F.when(is_transplant(), event_date)).alias("tx_date"),
            F.sort_array(F.collect_set(F.when(is_visit(), event_date))).alias(
                "visit_dates"
            ),
        )
    )


def has_visits() -> Column:
    return F.array_size("visit_dates") > 0


def explode_milestones(
    timelines: DataFrame, schedule: Schedule
) -> tuple[DataFrame, VisitWindow]:
    """Return one row per transplanted enrolment and ``milestone``, along with the ``VisitWindow`` for those rows."""
    milestones = timelines.filter(F.col("tx_date").isNotNull()).withColumn(
        "milestone", explode_literals(schedule.months)
    )
    return milestones, VisitWindow(
        F.col("tx_date"), F.col("milestone"), schedule.tolerance_days
    )


def on_time_flags(schedule: Schedule) -> dict[int, Column]:
    """Map each milestone to a flag for whether any visit falls in its window; null if there is no transplant date."""
    tx_date = F.col("tx_date")
    windows = {
        month: VisitWindow(tx_date, month, schedule.tolerance_days)
        for month in schedule.months
    }
    return {
        month: F.when(tx_date.isNotNull(), window.holds_any(F.col("visit_dates")))
        for month, window in windows.items()
    }
