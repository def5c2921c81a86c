"""Data quality checks for the transplant and visit dates used by the follow-up reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import entry_date
from graftwatch.model import DOCUMENT_KEY, ENROLMENT_KEY
from graftwatch.operators.joins import join_skewed
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.plans.followup.timelines import (
    is_transplant,
    is_visit,
    get_transplant_dates,
)

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class ConflictingDatesError(ValueError):
    """Raised when an enrolment has more than one transplant date."""


def find_transplant_date_conflicts(
    events: DataFrame, strict: bool = False
) -> DataFrame:
    """Return enrolments with multiple transplant dates, or raise on any if ``strict``. Reports use the earliest date."""
    distinct_dates = F.collect_set("event_date")
    conflicts = (
        events.filter(is_transplant())
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.array_size(distinct_dates).cast("long").alias("n_dates"),
            F.array_min(distinct_dates).alias("earliest"),
            F.array_max(distinct_dates).alias("latest"),
        )
        .filter(F.col("n_dates") > 1)
        .withColumn("spread_days", F.datediff("latest", "earliest"))
    )
    if strict and (n_conflicts := conflicts.count()):
        raise ConflictingDatesError(
            f"{n_conflicts} enrolments have more than one transplant date"
        )
    return conflicts


def find_implausible_visit_dates(events: DataFrame) -> DataFrame:
    """Return visits with no transplant, or whose date is null, unparseable, pre-transplant or after its first export."""
    visit_events = events.filter(is_visit())
    visits = visit_events.groupBy(*DOCUMENT_KEY, "field_value").agg(
        F.min("event_date").alias("visit_date"),
        F.min("export_date").alias("first_export"),
    )
    visit_date = F.col("visit_date")
    tx_date = F.col("tx_date")
    problem = (
        F.when(F.col("field_value").isNull(), "empty")
        .when(visit_date.isNull(), "unreadable")
        .when(tx_date.isNull(), "no_transplant")
        .when(visit_date < tx_date, "before_transplant")
        .when(visit_date > F.col("first_export"), "after_export")
    )
    return (
        join_skewed(
            visits,
            get_transplant_dates(events),
            ENROLMENT_KEY,
            "left",
            key_source=visit_events,
        )
        .select(
            *DOCUMENT_KEY, "field_value", visit_date, tx_date, problem.alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def with_entry_delay(events: DataFrame) -> DataFrame:
    """Add ``delay``, the days from event to data entry, and drop rows where either date cannot be parsed."""
    delay = F.datediff(entry_date(F.col("recorded_on")), "event_date")
    return with_columns_evaluated_once(events, delay=delay).filter(
        F.col("delay").isNotNull()
    )


def compute_entry_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of days from visit to data entry per centre and organ, within 0.01% rank error."""
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), accuracy=10_000
    )
    return (
        with_entry_delay(events.filter(is_visit()))
        .groupBy("center", "organ")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )
