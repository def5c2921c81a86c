"""Scorecard comparing centres across all four reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.facts import is_missing, is_required, is_enrolment_form
from graftwatch.functions.ratios import percentage
from graftwatch.model import ENROLMENT_KEY
from graftwatch.operators.rows import union_all
from graftwatch.plans.followup.adherence import report
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.samples.register import count_matched_samples, get_sample_types
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import Deliveries


def center_scorecard(
    facts: DataFrame, deliveries: Deliveries, cutoff: date
) -> DataFrame:
    """Return each centre's enrolment and sample counts, its adherence and missing rates, and its rank on both rates."""
    enrolment_stats = stage(
        facts.groupBy(*ENROLMENT_KEY).agg(
            F.bool_or(is_enrolment_form()).alias("enrolled"),
            F.count_if(is_required()).alias("n_facts"),
            F.count_if(is_required() & is_missing()).alias("n_missing"),
        )
    )
    metrics = union_all(
        [
            enrolment_stats.select("center", "enrolled", "n_facts", "n_missing"),
            count_matched_samples(
                deliveries.samples(), get_sample_types(deliveries), enrolment_stats
            ).select("center", "n"),
            report(
                build_timelines(events(facts)), cutoff, deliveries.study.schedule
            ).select("center", "actual", "expected"),
        ]
    )
    center_metrics = metrics.groupBy("center").agg(
        F.count_if("enrolled").alias("enrolments"),
        F.zeroifnull(F.sum("n")).alias("samples"),
        percentage(F.sum("actual"), F.sum("expected")).alias("adherence_pct"),
        percentage(F.sum("n_missing"), F.sum("n_facts")).alias("missing_pct"),
    )
    return center_metrics.withColumns(
        {
            "adherence_rank": _rank(-F.col("adherence_pct")),
            "completeness_rank": _rank(F.col("missing_pct")),
        }
    )


def _rank(sort_key: Column) -> Column:
    return F.when(
        sort_key.isNotNull(), F.rank().over(Window.orderBy(sort_key.asc_nulls_last()))
    )
