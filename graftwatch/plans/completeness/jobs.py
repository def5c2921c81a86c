"""Completeness reporting jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.model import SCHEMAS
from graftwatch.plans.completeness import rates
from graftwatch.plans.completeness.documents import find_incomplete_documents
from graftwatch.scratch import stage, transient_scratch
from graftwatch.sources.snapshots import read_latest_snapshot
from graftwatch.sources.store import TableSet, get_result_set


def save_completeness(
    facts: DataFrame, result_dir: str | None, cutoff: date | None = None
) -> TableSet:
    """Overwrite the ``completeness`` table set with the per-form and per-field reports."""
    table_set = get_result_set(facts.sparkSession, result_dir, "completeness")
    with transient_scratch(), table_set.begin(cutoff) as run:
        counts = stage(rates.count_missing(facts, *rates.FORM_FIELD_KEY))
        run.replace_all(
            by_form=rates.missing_by_form(counts),
            by_field=rates.missing_by_field(counts),
        )
    return table_set


def save_missing_worklist(facts: DataFrame, result_dir: str | None) -> TableSet:
    """Overwrite the ``missing_fields`` table set with incomplete documents and a CSV export partitioned by centre."""
    table_set = get_result_set(facts.sparkSession, result_dir, "missing_fields")
    with table_set.begin() as run:
        run.replace("worklist", find_incomplete_documents(facts))
        run.hand_out(
            "for_centers", run.read("worklist"), folders={"for_center": F.col("center")}
        )
    return table_set


def compute_snapshot_completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute completeness per centre and organ, reading only the latest snapshot. Empty if none exists."""
    snapshot_name, facts = read_latest_snapshot(spark, snapshot_dir) or (
        "",
        spark.createDataFrame([], SCHEMAS["form_facts"]),
    )
    return rates.count_missing(facts, "center", "organ").select(
        "center",
        "organ",
        F.lit(snapshot_name).alias("snapshot_name"),
        *rates.completeness_columns()
    )
