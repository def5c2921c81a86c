"""Jobs that incrementally update stored tables from new deliveries. Each is safe to interrupt and rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.model import BY_CENTER, BY_DOCUMENT, DOCUMENT_KEY
from graftwatch.operators.grouping import get_latest_records
from graftwatch.operators.joins import join_skewed, bloom_semi_join
from graftwatch.plans.history.versions import (
    FIELD_KEY,
    filter_dated_facts,
    expand_value_history,
    build_value_history,
)
from graftwatch.plans.ingest.facts import is_active_record, parse_forms
from graftwatch.scratch import stage, transient_scratch
from graftwatch.session import shuffles_sized_for
from graftwatch.sources.deliveries import Deliveries
from graftwatch.sources.manifest import is_clinical, is_usable
from graftwatch.sources.store import TableSet


def store_facts(result_set: TableSet, facts: DataFrame) -> TableSet:
    """Recreate the ``facts`` table from all given rows, partitioned by centre and bucketed by document hash."""
    with result_set.begin() as run:
        run.drop("facts")
        run.index.notes["versions"] = "stacked"
        run.upsert("facts", facts, BY_DOCUMENT, BY_CENTER, source=facts)
    return result_set


def merge_facts(result_set: TableSet, incoming: DataFrame) -> DataFrame:
    """Upsert into the stored ``facts`` table, keeping only the latest version of each document.

    A redelivery replaces the whole document, so fields absent from it are removed. Older deliveries are
    ignored, and deliveries with the same date keep all their distinct rows. The first merge into a table
    that still holds every version rewrites it in full; later merges read only the affected buckets and write
    only the affected documents.
    """
    with transient_scratch(), result_set.begin() as run:
        incoming = stage(
            incoming.select(
                *(
                    column["name"]
                    for column in run.index.tables["facts"].schema["fields"]
                )
            )
        )
        if (
            run.index.tables["facts"].keys
            and run.index.notes.get("versions") == "newest"
        ):
            document_keys = incoming.select(*DOCUMENT_KEY).distinct()
            existing = stage(
                bloom_semi_join(
                    run.read_around("facts", incoming), document_keys, BY_DOCUMENT
                )
            )
        else:
            existing = run.read("facts")
            run.drop("facts")
        run.index.notes["versions"] = "newest"
        combined = existing.union(incoming)
        with shuffles_sized_for(combined):
            run.upsert(
                "facts",
                get_latest_records(combined, BY_DOCUMENT, "export_date"),
                BY_DOCUMENT,
                BY_CENTER,
                source=combined,
            )
    return result_set.read("facts")


def merge_history(result_set: TableSet, facts: DataFrame) -> DataFrame:
    """Merge deliveries, in any order, into the stored value history. Only the affected documents are written."""
    field_values = filter_dated_facts(facts).select(
        *FIELD_KEY, "field_value", "export_date"
    )
    with transient_scratch(), result_set.begin() as run:
        if run.has("history"):
            document_keys = stage(field_values.select(*DOCUMENT_KEY).distinct())
            affected_history = bloom_semi_join(
                run.read_around("history", document_keys), document_keys, BY_DOCUMENT
            )
            field_values = field_values.union(
                stage(expand_value_history(affected_history))
            )
        with shuffles_sized_for(field_values):
            run.upsert(
                "history", build_value_history(field_values), BY_DOCUMENT, BY_CENTER
            )
    return result_set.read("history")


def find_discarded_documents(deliveries: Deliveries) -> DataFrame:
    """Return the keys of documents whose latest records by arrival time all have a negative status."""
    files = deliveries.manifest.filter(is_clinical("values") & is_usable())
    records = parse_forms(
        deliveries.records(files), files, keep=("center", "organ", "arrived_at")
    )
    last_active_at = F.max(F.when(is_active_record(), F.col("arrived_at")))
    return (
        records.filter(F.col("status").isNotNull() & F.col("document_id").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(last_active_at.eqNullSafe(F.max("arrived_at")).alias("alive"))
        .filter(~F.col("alive"))
        .select(*DOCUMENT_KEY)
    )


def purge_documents(result_set: TableSet, document_keys: DataFrame) -> DataFrame:
    """Delete documents from the stored ``facts`` table and return the deleted row count per document.

    ``document_keys`` must be distinct. The counts are appended to ``deletion_log`` in the same commit as the
    deletion. Only the documents' buckets are read, and only those with deleted rows are rewritten. An
    unbucketed table is bucketed first.
    """
    if not result_set.index().tables["facts"].keys:
        store_facts(result_set, result_set.read("facts"))
    with result_set.begin() as run:
        document_keys = stage(document_keys)
        rows_to_delete = join_skewed(
            run.read_around("facts", document_keys).select(*DOCUMENT_KEY),
            document_keys,
            BY_DOCUMENT,
            "semi",
        )
        deleted_counts = stage(
            rows_to_delete.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("n_deleted"))
        )
        run.append("deletion_log", deleted_counts)
        run.rewrite_around(
            "facts",
            deleted_counts,
            lambda existing: join_skewed(existing, document_keys, BY_DOCUMENT, "anti"),
        )
    return deleted_counts
