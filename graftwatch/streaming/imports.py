"""Streaming import that processes export records incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.joins import bloom_semi_join
from graftwatch.plans.ingest.facts import (
    FormImport,
    is_active_record,
    label_entries,
    parse_forms,
    unpivot_fields,
)
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import Deliveries
from graftwatch.sources.store import Run, TableSet
from graftwatch.streaming.live_table import LiveTable

DELIVERED_DOCUMENT_KEY = ("document_id", "patient_id", "export_dir", "file_path")
EXPORT_KEY = ("export_dir",)


def build_streaming_import(
    records: DataFrame, deliveries: Deliveries, table_set: TableSet
) -> LiveTable:
    """Build a stream that updates the ``facts`` table as records arrive for the files in ``deliveries``.

    A value record and its entry record can arrive in any order and with any delay, so both are stored in the
    ``records`` table. Each micro-batch rebuilds the facts of the affected documents only: values appear
    immediately, and entry codes are added when they arrive. Unparseable records go to ``quarantine``.
    Unlike the batch import, this does not filter out undersized exports, since more records may still arrive.
    """
    form_import = FormImport(deliveries)
    fields = form_import.fields
    dictionary = form_import.dictionary
    files = stage(
        form_import.files.withColumn(
            "file_path", F.coalesce("parent_path", "file_path")
        )
    )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        parsed = stage(parse_forms(batch_df, files, keep=("export_dir", "file_path")))
        run.append(
            "quarantine",
            parsed.filter(F.col("status").isNull()).select(*batch_df.columns),
        )
        active = parsed.filter(is_active_record()).drop("record_text")
        affected = (
            active.union(_read_affected_records(run, active))
            if run.has("records")
            else active
        )
        run.insert("records", active, DELIVERED_DOCUMENT_KEY, EXPORT_KEY)
        facts = unpivot_fields(affected.drop("export_dir", "file_path"), fields)
        run.upsert(
            "facts",
            label_entries(facts, dictionary),
            DELIVERED_DOCUMENT_KEY,
            EXPORT_KEY,
        )

    return LiveTable(records, "append", table_set, "facts", process_batch)


def count_facts_per_file(facts: DataFrame) -> DataFrame:
    """Report import progress per file: total facts, and counts with an entry code, a label or a null value."""
    return facts.groupBy("export_dir", "file_path").agg(
        F.count("*").alias("n_facts"),
        F.count("entry_code").alias("n_coded"),
        F.count("entry_label").alias("n_labelled"),
        F.count_if(F.col("field_value").isNull()).alias("n_null_values"),
    )


def _read_affected_records(run: Run, new_records: DataFrame) -> DataFrame:
    affected_keys = new_records.select(*DELIVERED_DOCUMENT_KEY).distinct()
    return stage(
        bloom_semi_join(
            run.read_around("records", new_records),
            affected_keys,
            DELIVERED_DOCUMENT_KEY,
        )
    )
