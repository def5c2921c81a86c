"""Document history queries over the archived facts and landed deliveries in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.plans.history import jobs, versions
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.scratch import transient_scratch
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.store import TableSet, get_result_set
from graftwatch.sources.tables import read_facts

FIRST_MERGE_DAY = date(2024, 1, 1)
"""Deliveries before this date form the initial load of the audit trail."""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged documents in each delivery."""
    return versions.count_delivery_changes(read_facts(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from data entry to first delivery, and count late-arriving documents."""
    return versions.compute_delivery_lag(read_facts(spark, data_dir))


def document_finalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents that are final on arrival, finalised later or still open, and report time to finalisation."""
    return versions.summarize_document_finalisation(read_facts(spark, data_dir))


def fact_history(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    first_merge_day: date = FIRST_MERGE_DAY,
) -> DataFrame:
    """Build the audit trail from deliveries before ``first_merge_day``, merge in the later ones, and return it."""
    facts = read_facts(spark, data_dir)
    result_set = get_result_set(spark, result_dir, "audit_trail")
    jobs.merge_history(result_set, facts.filter(F.col("export_date") < first_merge_day))
    return jobs.merge_history(
        result_set, facts.filter(F.col("export_date") >= first_merge_day)
    ).drop("delivered_on")


def facts_upsert(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Upsert the landed deliveries into a working copy of the archive, and return that copy."""
    working_copy = _get_or_create_working_copy(spark, data_dir, result_dir)
    with transient_scratch():
        return jobs.merge_facts(
            working_copy, FormImport(LandedTables(spark, data_dir)).facts()
        )


def discarded_documents_purge(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Purge documents discarded in the landed deliveries from the archive's working copy; return the deletion log."""
    working_copy = _get_or_create_working_copy(spark, data_dir, result_dir)
    return jobs.purge_documents(
        working_copy, jobs.find_discarded_documents(LandedTables(spark, data_dir))
    )


def _get_or_create_working_copy(
    spark: SparkSession, data_dir: str, result_dir: str | None
) -> TableSet:
    """Return the ``current_facts`` result set, copying the archive on first use. The archive is never modified."""
    result_set = get_result_set(spark, result_dir, "current_facts")
    return (
        result_set
        if "facts" in result_set.names()
        else jobs.store_facts(result_set, read_facts(spark, data_dir))
    )
