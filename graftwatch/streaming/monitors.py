"""Streaming versions of the reports. Each takes streams from ``read_feed`` and a dedicated table set."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import entry_date
from graftwatch.functions.facts import is_required
from graftwatch.model import BY_DOCUMENT, DOCUMENT_KEY, ENROLMENT_KEY
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.plans.completeness.rates import count_missing, missing_pct
from graftwatch.plans.followup.timelines import events, on_time_flags, build_timelines
from graftwatch.plans.population.recruitment import (
    get_enrolment_entries,
    weekly_entries,
)
from graftwatch.plans.samples.register import inventory, project_final_samples
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import union_samples
from graftwatch.sources.store import TableSet
from graftwatch.streaming.live_table import LiveTable
from graftwatch.study import STANDARD_SCHEDULE, Schedule


def enrolment_counts(facts: DataFrame, saved: TableSet) -> LiveTable:
    """Count enrolment forms per centre, organ and entry week. Redelivered forms are deduplicated."""
    count_fn = partial(weekly_entries, keys=("center", "organ"))
    return LiveTable.counting_distinct(
        get_enrolment_entries(facts), count_fn, saved, "enrolment_counts"
    )


def completeness_windows(
    facts: DataFrame, saved: TableSet, weeks: int = 4
) -> LiveTable:
    """Compute each centre's missing-value rate over sliding entry-date windows that start every Sunday."""
    entry_ts = entry_date(F.col("recorded_on")).cast("timestamp_ntz")
    # Windows are aligned to the Unix epoch (1970-01-01), which is three days before a Sunday.
    window = F.window("entered", f"{weeks} weeks", "1 week", startTime="3 days")
    counts = count_missing(
        with_columns_evaluated_once(facts.filter(is_required()), entered=entry_ts),
        "center",
        window,
    )
    result = counts.select(
        "center",
        F.col("window.start").cast("date").alias("window_start"),
        F.col("window.end").cast("date").alias("window_end"),
        "n_facts",
        "n_missing",
        missing_pct(),
    )
    return LiveTable.replacing(result, saved, "completeness_windows")


def followup_status(
    facts: DataFrame, saved: TableSet, schedule: Schedule = STANDARD_SCHEDULE
) -> LiveTable:
    """Track each enrolment's transplant and visit dates, with an on-time flag per milestone.

    The streaming state holds the enrolment's timeline, so events may arrive out of order: a visit can arrive
    before its transplant date, and a late-arriving earlier transplant date shifts the visit windows.
    """
    status = build_timelines(events(facts)).select(
        *ENROLMENT_KEY,
        "tx_date",
        F.array_max("visit_dates").alias("last_visit"),
        F.array_size("visit_dates").cast("long").alias("n_visit_dates"),
        *(
            flag.alias(f"on_time_{month}")
            for month, flag in on_time_flags(schedule).items()
        ),
    )
    return LiveTable.upserting(status, saved, "followup_status", ENROLMENT_KEY)


def document_status(facts: DataFrame, saved: TableSet) -> LiveTable:
    """Track each document's latest status, first and last export dates, and delivery count."""
    documents = facts.groupBy(*BY_DOCUMENT).agg(
        F.max(F.struct("export_date", "status"))["status"].alias("status"),
        F.min("export_date").alias("first_export"),
        F.max("export_date").alias("last_export"),
        # collect_set drops nulls, so wrap the date in a struct to count a null date as a delivery.
        F.array_size(F.collect_set(F.struct("export_date")))
        .cast("long")
        .alias("n_deliveries"),
    )
    status = documents.select(
        *DOCUMENT_KEY, "status", "first_export", "last_export", "n_deliveries"
    )
    return LiveTable.upserting(status, saved, "documents", BY_DOCUMENT)


def sample_inventory(
    blood_samples: DataFrame,
    other_samples: DataFrame,
    types: DataFrame,
    roster: DataFrame,
    saved: TableSet,
) -> LiveTable:
    """Count final samples per kind, centre, organ and type, including samples from unknown patients.

    ``types`` and ``roster`` are materialised once up front, so their sources are not reread for each micro-batch.
    """
    count_fn = partial(inventory, types=stage(types), roster=stage(roster))
    samples = project_final_samples(union_samples(blood_samples, other_samples))
    return LiveTable.counting_distinct(samples, count_fn, saved, "sample_inventory")


def upload_sessions(
    files: DataFrame, saved: TableSet, gap: str = "60 minutes"
) -> LiveTable:
    """Group each export's file arrivals into session windows. Inactivity longer than ``gap`` starts a new session."""
    sessions = files.groupBy("export_dir", F.session_window("arrived_at", gap)).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count("*").alias("n_files"),
        F.count_if(F.col("header_text").isNull()).alias("n_empty"),
    )
    return LiveTable.replacing(
        sessions.drop("session_window"), saved, "upload_sessions"
    )
