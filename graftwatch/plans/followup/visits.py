"""Patient-level follow-up: visit classification and worklists for the centres."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.dates import VisitWindow, nearest_date
from graftwatch.model import ENROLMENT_KEY
from graftwatch.operators.rows import explode_literals, expand_ranges
from graftwatch.plans.followup.timelines import (
    is_transplant,
    is_visit,
    explode_milestones,
)
from graftwatch.study import STANDARD_SCHEDULE, Schedule


def number_visits(events: DataFrame) -> DataFrame:
    """Return one row per visit, with ``tx_date`` and ``visit_no``, for enrolments that have a transplant field.

    Visits are numbered per patient across centres and organs, including duplicates and unparseable dates.
    An enrolment without visits keeps one placeholder row. Events are pre-aggregated so that the window
    functions process one row per enrolment and day regardless of skew; the number ranges are expanded afterwards.
    """
    daily_counts = events.groupBy(*ENROLMENT_KEY, "event_date").agg(
        F.count_if(is_visit()).alias("n_visits"),
        F.bool_or(is_transplant()).alias("is_transplant"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        *map(F.asc_nulls_last, ("event_date", "center", "organ"))
    )
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY)
    event_date = F.col("event_date")
    has_visit = F.col("n_visits") > 0
    numbered_days = daily_counts.withColumn(
        "last_no", F.when(has_visit, F.sum("n_visits").over(patient_window))
    ).withColumns(
        {
            "tx_date": F.min(F.when(F.col("is_transplant"), event_date)).over(
                enrolment_window
            ),
            "transplanted": F.bool_or("is_transplant").over(enrolment_window),
            "visited": F.bool_or(has_visit).over(enrolment_window),
        }
    )
    is_placeholder = ~F.col("visited") & event_date.eqNullSafe(F.col("tx_date"))
    ranges = numbered_days.filter(
        F.col("transplanted") & (has_visit | is_placeholder)
    ).select(
        *ENROLMENT_KEY,
        "tx_date",
        F.when(has_visit, event_date).alias("visit_date"),
        (F.col("last_no") - F.col("n_visits") + 1).alias("first_no"),
        "last_no",
    )
    return expand_ranges(ranges, "first_no", "last_no", "visit_no")


def classify_visit(in_window: Column, due: Column) -> Column:
    """Return "ok" if the flags match, "not needed" if only in the window, "not done" if only due. Nulls propagate."""
    return (
        F.when(in_window == due, "ok")
        .when(in_window & ~due, "not needed")
        .when(~in_window & due, "not done")
    )


def evaluate_visits(
    events: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Evaluate every visit from ``number_visits`` against each milestone window of its enrolment."""
    window = VisitWindow(F.col("tx_date"), F.col("milestone"), schedule.tolerance_days)
    in_window = window.holds(F.col("visit_date"))
    due = window.is_due(cutoff)
    return (
        number_visits(events)
        .withColumn("milestone", explode_literals(schedule.months))
        .select(
            *ENROLMENT_KEY,
            F.col("visit_no").cast("int"),
            "milestone",
            "tx_date",
            "visit_date",
            F.datediff(F.lit(cutoff), "tx_date").alias("days_since_tx"),
            F.datediff(F.lit(cutoff), "visit_date").alias("days_since_visit"),
            window.start.alias("window_start"),
            window.end.alias("window_end"),
            in_window.alias("in_window"),
            due.alias("due"),
            classify_visit(in_window, due).alias("verdict"),
        )
    )


def find_overdue_milestones(
    timelines: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Return milestones whose window closed without a visit, with the enrolment's visit nearest the target date."""
    milestones, window = explode_milestones(timelines, schedule)
    visit_dates = F.col("visit_dates")
    return (
        milestones.filter(window.is_due(cutoff) & ~window.holds_any(visit_dates))
        .select(
            *ENROLMENT_KEY,
            "milestone",
            window.target.alias("target_date"),
            F.datediff(F.lit(cutoff), window.end).alias("days_overdue"),
            nearest_date(visit_dates, window.target).alias("nearest_visit"),
        )
        .withColumn("days_off", F.datediff("nearest_visit", "target_date"))
    )


def find_upcoming_milestones(
    timelines: DataFrame,
    cutoff: date,
    days_ahead: int = 28,
    schedule: Schedule = STANDARD_SCHEDULE,
) -> DataFrame:
    """Return milestones with no visit whose window is still open after the cut-off or opens within ``days_ahead``."""
    milestones, window = explode_milestones(timelines, schedule)
    is_upcoming = (window.end > cutoff) & (
        window.start <= cutoff + timedelta(days_ahead)
    )
    return milestones.filter(
        is_upcoming & ~window.holds_any(F.col("visit_dates"))
    ).select(
        *ENROLMENT_KEY,
        "milestone",
        window.start.alias("window_start"),
        window.end.alias("window_end"),
        F.datediff(window.end, F.lit(cutoff)).alias("days_left"),
        F.array_max(
            F.filter("visit_dates", lambda visit_date: visit_date <= cutoff)
        ).alias("last_visit"),
    )


def visit_gaps(timelines: DataFrame, cutoff: date) -> DataFrame:
    """Return each enrolment's last contact and longest gap between contacts, from the transplant to the cut-off."""
    visit_dates = F.filter(
        "visit_dates",
        lambda visit_date: (visit_date > F.col("tx_date")) & (visit_date <= cutoff),
    )
    contacts = F.col("contacts")

    def gap_before(visit_date: Column, index: Column) -> Column:
        previous_contact = F.get(contacts, index)
        return F.struct(
            F.datediff(previous_contact, visit_date).alias("negative_days"),
            previous_contact.alias("start"),
        )

    return (
        timelines.filter(F.col("tx_date") <= cutoff)
        .withColumn("visits", visit_dates)
        .withColumn("contacts", F.array_prepend("visits", F.col("tx_date")))
        .withColumn("longest", F.array_min(F.transform("visits", gap_before)))
        .select(
            *ENROLMENT_KEY,
            "tx_date",
            F.array_size("visits").cast("long").alias("n_visits"),
            F.array_max(contacts).alias("last_contact"),
            F.datediff(F.lit(cutoff), F.array_max(contacts)).alias("days_silent"),
            (-F.col("longest.negative_days")).alias("longest_gap_days"),
            F.col("longest.start").alias("gap_start"),
        )
    )
