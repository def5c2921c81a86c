"""Completeness reports on the archived facts in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftwatch.plans.completeness import documents, nesting, rates
from graftwatch.plans.completeness.jobs import (
    save_missing_worklist,
    compute_snapshot_completeness,
)
from graftwatch.scratch import create_result_folder
from graftwatch.sources.snapshots import write_yearly_snapshots
from graftwatch.sources.tables import read_facts
from graftwatch.study import DATA_LOCK_DATE

YEARLY_LOCK_DATES = tuple(
    DATA_LOCK_DATE.replace(year=year) for year in range(2020, DATA_LOCK_DATE.year + 1)
)


def missing_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate of mandatory fields in final documents, per centre, organ and form file."""
    return rates.missing_by_form(
        rates.count_missing(read_facts(spark, data_dir), *rates.FORM_FILE_KEY)
    )


def missing_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate of each mandatory field in final documents."""
    return rates.missing_by_field(
        rates.count_missing(read_facts(spark, data_dir), *rates.FORM_FIELD_KEY)
    )


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing percentages per organ and form, pivoted by centre."""
    return rates.missing_matrix(read_facts(spark, data_dir))


def missing_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a completeness cube with all subtotals, for drilling down from the study-wide total."""
    return rates.build_missing_totals_cube(read_facts(spark, data_dir))


def completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's missing rate by month of data entry."""
    return rates.compute_completeness_trend(read_facts(spark, data_dir))


def top_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's ten most frequently missing mandatory fields, compared with the other centres."""
    return rates.find_top_missing_fields(read_facts(spark, data_dir))


def completeness_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = YEARLY_LOCK_DATES
) -> DataFrame:
    """Return point-in-time completeness for each date, counting each document once."""
    return documents.completeness_as_of(read_facts(spark, data_dir), as_of_dates)


def missing_field_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of missing mandatory fields within each form."""
    return documents.missing_field_pairs(read_facts(spark, data_dir))


def missing_worklist(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Save each centre's worklist of final documents with missing mandatory fields, and return the combined list."""
    return save_missing_worklist(read_facts(spark, data_dir), result_dir).read(
        "worklist"
    )


def document_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested documents to their roots, flagging dangling parent references and cycles."""
    return nesting.resolve_document_roots(read_facts(spark, data_dir))


def nested_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness rolled up over each document and its descendants."""
    return nesting.compute_nested_completeness(read_facts(spark, data_dir))


def latest_snapshot_completeness(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Write one snapshot per delivery year and return the completeness of the latest snapshot."""
    snapshot_dir = snapshot_dir or create_result_folder(spark, "snapshots")
    write_yearly_snapshots(read_facts(spark, data_dir), snapshot_dir)
    return compute_snapshot_completeness(spark, snapshot_dir)
