"""Visit adherence: on-time visits relative to visits due.

``actual`` includes visits whose window has not closed yet, so performance can exceed 100. Enrolments
with no dated visit are excluded from both counts, except in ``build_report_with_unvisited``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import VisitWindow
from graftwatch.functions.ratios import rounded_percentage
from graftwatch.model import ENROLMENT_KEY
from graftwatch.operators.rows import explode_literals, with_columns_evaluated_once
from graftwatch.plans.followup.timelines import (
    has_visits,
    is_transplant,
    is_visit,
    explode_milestones,
)
from graftwatch.study import STANDARD_SCHEDULE, Schedule

REPORT_KEY = ("center", "organ", "milestone")


def compute_adherence_flags(
    timelines: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Return 0/1 flags per enrolment and milestone: ``actual`` (visited on time) and ``expected`` (visit due)."""
    milestones, window = explode_milestones(timelines.filter(has_visits()), schedule)
    return milestones.select(
        *ENROLMENT_KEY, "milestone", *_adherence_flag_columns(window, cutoff)
    )


def report(
    timelines: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Compute adherence per centre, organ and milestone."""
    return _aggregate_flags(
        compute_adherence_flags(timelines, cutoff, schedule), REPORT_KEY
    )


def build_report_with_unvisited(
    timelines: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Compute adherence for all transplanted enrolments. ``never_seen`` counts those due with no visits at all."""
    milestones, window = explode_milestones(timelines, schedule)
    never_seen = (window.is_due(cutoff) & ~has_visits()).cast("int").alias("never_seen")
    return _aggregate_flags(
        milestones.select(
            *REPORT_KEY, *_adherence_flag_columns(window, cutoff), never_seen
        ),
        REPORT_KEY,
        "never_seen",
    )


def sweep_schedules(
    timelines: DataFrame, cutoff: date, months: Sequence[int], tolerances: Sequence[int]
) -> DataFrame:
    """Compute adherence for every combination of milestone and tolerance in a single pass over the timelines."""
    milestones, _ = explode_milestones(
        timelines.filter(has_visits()), Schedule(tuple(months))
    )
    window = VisitWindow(F.col("tx_date"), F.col("milestone"), F.col("tolerance_days"))
    keys = (*REPORT_KEY, "tolerance_days")
    return _aggregate_flags(
        milestones.withColumn("tolerance_days", explode_literals(tolerances)).select(
            *keys, *_adherence_flag_columns(window, cutoff)
        ),
        keys,
    )


def build_report_history(
    events: DataFrame, cutoffs: Sequence[date], schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Build a point-in-time report for each cut-off, using only the events delivered by then.

    Each event date is tagged with the earliest cut-off on or after its delivery. This way the events are
    shuffled only once, and the timelines for all cut-offs are derived from the tagged sets.
    """
    known_at = F.coalesce(
        *(F.when(F.col("export_date") <= cutoff, cutoff) for cutoff in sorted(cutoffs))
    )
    tagged_event = F.struct("known_at", "event_date")
    events_by_enrolment = (
        with_columns_evaluated_once(events, known_at=known_at)
        .dropna(subset=["known_at", "event_date"])
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.collect_set(F.when(is_transplant(), tagged_event)).alias("transplants"),
            F.collect_set(F.when(is_visit(), tagged_event)).alias("visits"),
        )
    )

    def dates_as_of_cutoff(events_column: str) -> Column:
        return F.filter(
            events_column, lambda event: event["known_at"] <= F.col("as_of")
        )["event_date"]

    per_cutoff = events_by_enrolment.withColumn("as_of", explode_literals(cutoffs))
    timelines = with_columns_evaluated_once(
        per_cutoff,
        tx_date=F.array_min(dates_as_of_cutoff("transplants")),
        visit_dates=dates_as_of_cutoff("visits"),
    )
    milestones, window = explode_milestones(timelines.filter(has_visits()), schedule)
    keys = ("as_of", *REPORT_KEY)
    return _aggregate_flags(
        milestones.select(*keys, *_adherence_flag_columns(window, F.col("as_of"))), keys
    )


def _adherence_flag_columns(window: VisitWindow, cutoff: Column | date) -> list[Column]:
    return [
        window.holds_any(F.col("visit_dates")).cast("int").alias("actual"),
        window.is_due(cutoff).cast("int").alias("expected"),
    ]


def _aggregate_flags(
    flags: DataFrame, keys: Sequence[str], *extra_flags: str
) -> DataFrame:
    sums = [F.sum(flag).alias(flag) for flag in ("actual", "expected", *extra_flags)]
    performance = rounded_percentage(F.col("actual"), F.col("expected"), places=2)
    return flags.groupBy(*keys).agg(*sums).withColumn("performance", performance)
