"""Data quality queries over the archived facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.model import DOCUMENT_KEY
from graftwatch.operators.joins import null_safe_join
from graftwatch.plans.followup import adherence
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.plans.quality import dates, enrolment_forms, outliers, values
from graftwatch.plans.quality.audit import draw_audit_sample
from graftwatch.plans.quality.date_repair import (
    propose_date_repairs,
    apply_date_repairs,
)
from graftwatch.plans.quality.drift import compute_value_drift
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.tables import read_facts, read_table
from graftwatch.study import DATA_LOCK_DATE


def entry_code_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the entry codes used for completeness against the actual field values."""
    return values.count_entry_code_contradictions(read_facts(spark, data_dir))


def mandatory_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields that only some centres or deliveries flag as mandatory, and the missing values this hides."""
    return values.find_mandatory_flag_conflicts(read_facts(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each field in each form."""
    return values.field_profile(read_facts(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values per field to reveal defaults and placeholders."""
    return values.find_frequent_values(read_facts(spark, data_dir))


def coded_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and decode the values of coded fields such as drugs and pathogens, including unlisted codes."""
    landed = LandedTables(spark, data_dir)
    return values.count_coded_values(
        read_facts(spark, data_dir), landed.table("code_lists"), landed.manifest
    )


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers in numeric fields, such as values with a misplaced decimal point."""
    return outliers.find_numeric_outliers(
        read_facts(spark, data_dir), read_table(spark, data_dir, "field_metadata")
    )


def general_forms_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot enrolment forms to one row per delivered document, flagging conflicting values."""
    return enrolment_forms.pivot_forms(read_facts(spark, data_dir))


def shared_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient ids that appear to be shared by more than one person."""
    return enrolment_forms.find_shared_patient_ids(read_facts(spark, data_dir))


def transplant_date_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return enrolments with more than one transplant date. With ``strict``, raise if there are any."""
    return dates.find_transplant_date_conflicts(
        events(read_facts(spark, data_dir)), strict
    )


def implausible_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with no transplant, or whose date is null, unparseable, pre-transplant or after its first export."""
    return dates.find_implausible_visit_dates(events(read_facts(spark, data_dir)))


def approx_entry_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of days from visit to data entry, per centre and organ."""
    return dates.compute_entry_delay_quantiles(events(read_facts(spark, data_dir)))


def unreadable_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a repair for each unparseable or mistyped transplant or visit date."""
    return propose_date_repairs(events(read_facts(spark, data_dir)))


def followup_after_repair(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return the follow-up report with all proposed date repairs applied, alongside the counts before repair."""
    required_columns = [
        *DOCUMENT_KEY,
        "recorded_on",
        "export_date",
        "field_value",
        "event_kind",
        "event_date",
    ]
    original_events = stage(
        events(read_facts(spark, data_dir)).select(required_columns).distinct()
    )
    repaired_report = adherence.report(
        build_timelines(
            apply_date_repairs(original_events, propose_date_repairs(original_events))
        ),
        cutoff,
    )
    original_report = adherence.report(build_timelines(original_events), cutoff).select(
        *adherence.REPORT_KEY,
        F.col("actual").alias("actual_before"),
        F.col("expected").alias("expected_before")
    )
    return null_safe_join(
        repaired_report, original_report, adherence.REPORT_KEY, "left"
    ).fillna(0, ["actual_before", "expected_before"])


def audit_document_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 5% random sample of final documents, stratified by centre and organ."""
    return draw_audit_sample(read_facts(spark, data_dir), seed=seed)


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between each landed delivery's measurements and its centre's archived measurements."""
    landed = LandedTables(spark, data_dir)
    return compute_value_drift(
        FormImport(landed).facts(),
        read_facts(spark, data_dir),
        landed.table("field_metadata"),
    )
