"""Follow-up queries over the archived facts in a data folder. The cut-off defaults to the archive's data lock date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftwatch.model import ENROLMENT_KEY
from graftwatch.plans.followup import adherence, pages, visits
from graftwatch.plans.followup.jobs import save_followup, save_overdue_worklist
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.sources.tables import read_facts
from graftwatch.study import DATA_LOCK_DATE

FIRST_YEAR = 2019
SWEEP_MONTHS = (1, 3, 6, 9, 12, 18, 24)
SWEEP_TOLERANCES = (7, 14, 28, 56)

_QUARTER_ENDS = ((3, 31), (6, 30), (9, 30), (12, 31))


def followup_report(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    cutoff: date | None = DATA_LOCK_DATE,
) -> DataFrame:
    """Run the follow-up job and return on-time and due visit counts per centre, organ and milestone."""
    return save_followup(read_facts(spark, data_dir), result_dir, cutoff).read("report")


def followup_overdue(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    cutoff: date | None = DATA_LOCK_DATE,
) -> DataFrame:
    """Save each centre's overdue milestones and return the combined worklist."""
    return save_overdue_worklist(read_facts(spark, data_dir), result_dir, cutoff).read(
        "worklist"
    )


def followup_upcoming(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return the invitation worklist: milestones whose window is open or about to open and has no visit yet."""
    return visits.find_upcoming_milestones(_load_timelines(spark, data_dir), cutoff)


def followup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of every transplant and visit date."""
    return events(read_facts(spark, data_dir)).select(
        *ENROLMENT_KEY, "event_kind", "field_value", "event_date"
    )


def followup_visits(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Evaluate every visit against each of the patient's milestone windows."""
    return visits.evaluate_visits(events(read_facts(spark, data_dir)), cutoff)


def followup_patients(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Flag, per patient and milestone, whether an on-time visit occurred and whether one was due."""
    return adherence.compute_adherence_flags(_load_timelines(spark, data_dir), cutoff)


def followup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organs with follow-up data and the number of reporting centres for each."""
    return pages.build_organ_pages(
        adherence.report(_load_timelines(spark, data_dir), DATA_LOCK_DATE)
    )


def followup_series(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return expected and actual visit counts as a long-format chart series."""
    return pages.series(adherence.report(_load_timelines(spark, data_dir), cutoff))


def followup_scorecard(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return one wide row per organ and centre, with performance min-max scaled across centres."""
    return pages.build_scorecard(
        adherence.report(_load_timelines(spark, data_dir), cutoff)
    )


def followup_with_unvisited(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Compute adherence, including patients with no visits in the denominator."""
    return adherence.build_report_with_unvisited(
        _load_timelines(spark, data_dir), cutoff
    )


def followup_history(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    cutoff: date = DATA_LOCK_DATE,
) -> DataFrame:
    """Return a point-in-time report for each quarter end up to the cut-off."""
    quarter_ends = [
        date(year, month, day)
        for year in range(first_year, cutoff.year + 1)
        for month, day in _QUARTER_ENDS
    ]
    return adherence.build_report_history(
        events(read_facts(spark, data_dir)),
        [end for end in quarter_ends if end <= cutoff],
    )


def followup_schedule_sweep(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DATA_LOCK_DATE,
    months: Sequence[int] = SWEEP_MONTHS,
    tolerances: Sequence[int] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Compute adherence for an extended schedule across a range of tolerances."""
    return adherence.sweep_schedules(
        _load_timelines(spark, data_dir), cutoff, months, tolerances
    )


def visit_gaps(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return each patient's last contact and longest gap between contacts, to identify loss to follow-up."""
    return visits.visit_gaps(_load_timelines(spark, data_dir), cutoff)


def _load_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_timelines(events(read_facts(spark, data_dir)))
