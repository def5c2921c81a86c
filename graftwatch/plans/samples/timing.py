"""Match samples to their patients' follow-up milestones and visits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import parse_form_date, nearest_date
from graftwatch.model import BLOOD_SAMPLE, OTHER_SAMPLE
from graftwatch.operators.joins import join_skewed
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.plans.followup.timelines import (
    is_visit,
    explode_milestones,
    get_transplant_dates,
)
from graftwatch.plans.samples.register import filter_final_samples
from graftwatch.study import STANDARD_SCHEDULE, Schedule


def filter_dated_samples(samples: DataFrame) -> DataFrame:
    """Return final samples that have a patient id and a parseable collection date, added as ``taken_date``."""
    parsed = with_columns_evaluated_once(
        filter_final_samples(samples), taken_date=parse_form_date(F.col("taken_on"))
    )
    return parsed.filter(
        F.col("patient_id").isNotNull() & F.col("taken_date").isNotNull()
    )


def compute_milestone_coverage(
    samples: DataFrame,
    events: DataFrame,
    cutoff: date,
    schedule: Schedule = STANDARD_SCHEDULE,
) -> DataFrame:
    """Count the enrolments due at each milestone and how many have a sample collected within its window.

    Before the join, samples are aggregated to two date sets per patient, each with at most one entry per day.
    """

    def collect_sample_dates(kind: str) -> Column:
        return F.collect_set(F.when(F.col("kind") == kind, F.col("taken_date"))).alias(
            kind
        )

    sample_dates = (
        filter_dated_samples(samples)
        .groupBy("patient_id")
        .agg(collect_sample_dates(BLOOD_SAMPLE), collect_sample_dates(OTHER_SAMPLE))
    )
    milestones, window = explode_milestones(
        get_transplant_dates(events).join(sample_dates, "patient_id", "left"), schedule
    )
    return (
        milestones.filter(window.is_due(cutoff))
        .withColumns(
            {
                "has_blood": window.holds_any(F.col(BLOOD_SAMPLE)),
                "has_other": window.holds_any(F.col(OTHER_SAMPLE)),
            }
        )
        .groupBy("center", "organ", "milestone")
        .agg(
            F.count("*").alias("n_due"),
            F.count_if("has_blood").alias("n_blood"),
            F.count_if("has_other").alias("n_other"),
            F.count_if(F.col("has_blood") & F.col("has_other")).alias("n_both"),
        )
    )


def match_nearest_visits(
    samples: DataFrame, events: DataFrame, max_days: int = 28
) -> DataFrame:
    """Match each distinct sample to its patient's nearest visit within ``max_days``, preferring the earlier on a tie.

    This is a bucketed range join. Buckets are as wide as a visit's matching window, and each visit is assigned to
    the one or two that its window overlaps. A sample then joins to one short date array, by patient and bucket.
    """

    def to_bucket(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (2 * max_days + 1))

    visit_date = F.col("event_date")
    taken_date = F.col("taken_date")
    visit_buckets = F.sequence(
        to_bucket(F.date_sub(visit_date, max_days)),
        to_bucket(F.date_add(visit_date, max_days)),
    )
    candidates = (
        events.filter(is_visit())
        .select("patient_id", visit_date, F.explode(visit_buckets).alias("period"))
        .groupBy("patient_id", "period")
        .agg(F.collect_set(visit_date).alias("visit_dates"))
    )
    tubes = (
        filter_dated_samples(samples)
        .filter(F.col("id_sample").isNotNull())
        .select(
            "kind",
            "id_sample",
            "patient_id",
            taken_date,
            to_bucket(taken_date).alias("period"),
        )
    )
    visits_in_range = F.filter(
        "visit_dates",
        lambda candidate: F.abs(F.datediff(candidate, taken_date)) <= max_days,
    )
    return (
        join_skewed(
            tubes.distinct(),
            candidates,
            ["patient_id", "period"],
            "left",
            key_source=tubes,
        )
        .select(
            "kind",
            "id_sample",
            "patient_id",
            taken_date,
            nearest_date(visits_in_range, taken_date).alias("visit_date"),
        )
        .withColumn("days_apart", F.datediff(taken_date, "visit_date"))
    )
