"""Transform clinical forms and their sidecars into facts: one row per document and field.

Records are joined to their entry codes before unpivoting, so the only large join shuffles one row per
record rather than one per fact. All file-level metadata is held in a small lookup table, the field plan.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.cells import find_matching_column_index, find_column_index
from graftwatch.functions.paths import is_entry_state_file
from graftwatch.functions.text import parse_integer
from graftwatch.model import (
    CONTAINER_HEADER,
    DOCUMENT_HEADER,
    FACT_COLUMNS,
    RECORDED_HEADER,
    STATUS_CREATED,
    STATUS_HEADER,
)
from graftwatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    left_join_many_to_many,
)
from graftwatch.scratch import stage
from graftwatch.session import run_concurrently
from graftwatch.sources.deliveries import Deliveries
from graftwatch.sources.manifest import PATIENT_HEADER, has_role, is_clinical, is_usable
from graftwatch.sources.records import split_records

MIN_FACTS_PER_EXPORT = 2

# Description substring that identifies the entry code definitions in an entry-state file.
ENTRY_CODE_MARKER = "Zustand"

KEY_HEADERS = {
    "document_id": DOCUMENT_HEADER,
    "container_id": CONTAINER_HEADER,
    "recorded_on": RECORDED_HEADER,
    "status": STATUS_HEADER,
}

_ENTRY_JOIN_KEY = ["document_id", "patient_id", "entries_id"]


def select_importable_files(manifest: DataFrame) -> DataFrame:
    """Return the usable clinical values files and entry sidecars."""
    return manifest.filter(is_clinical("values", "entries") & is_usable())


def key_positions() -> dict[str, Column]:
    """Return the header index of each key column shared by all forms."""
    header = F.col("header")
    positions = {
        column: find_column_index(header, name) for column, name in KEY_HEADERS.items()
    }
    return {
        "patient_id": find_matching_column_index(header, PATIENT_HEADER),
        **positions,
    }


def is_field_name(name: Column) -> Column:
    """Check that a header name is not one of the key columns shared by all forms."""
    return ~name.isin(*KEY_HEADERS.values()) & ~name.rlike(PATIENT_HEADER)


def parse_forms(
    records: DataFrame, files: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse the records of usable form files into key columns, an integer ``status`` and a ``cells`` array.

    ``status`` is null for records that cannot be imported; ``record_text`` is retained only for those.
    """
    parsed = split_records(records, files, key_positions(), keep).withColumn(
        "status", parse_integer(F.col("status"))
    )
    return parsed.withColumn(
        "record_text", F.when(F.col("status").isNull(), F.col("record_text"))
    )


def is_active_record() -> Column:
    """Check that a record parsed successfully and has not been discarded by the centre."""
    return F.col("status") >= STATUS_CREATED


def build_entry_state_dictionary(
    files: DataFrame, entry_states: DataFrame
) -> DataFrame:
    """Return each export's entry codes and labels from its first entry-state file, ordered by path."""
    first_path = F.min("file_path").over(Window.partitionBy("export_dir"))
    first_files = (
        files.filter(is_entry_state_file(F.col("file_path")))
        .withColumn("first_path", first_path)
        .filter(F.col("file_path") == F.col("first_path"))
    )
    return first_files.join(
        entry_states.filter(F.col("description").contains(ENTRY_CODE_MARKER)), "file_id"
    ).select(
        "export_dir",
        "file_path",
        "description",
        "code",
        F.col("meaning").alias("entry_label"),
    )


def build_field_plan(manifest: DataFrame, field_metadata: DataFrame) -> DataFrame:
    """List the fields to unpivot from each usable clinical values file, with their column indices.

    A field produces one fact per occurrence in the file's metadata. ``entries_id`` identifies the sidecar
    that holds its entry code, if any. The sidecar is read with the same metadata, so a field listed n times
    matches each entry code n times; ``copy_no`` numbers these duplicates.
    """
    sidecar_key = ["export_dir", F.col("parent_path").alias("file_path")]
    entry_files = manifest.filter(is_clinical("entries") & is_usable()).select(
        *sidecar_key,
        F.col("file_id").alias("entries_id"),
        F.col("header").alias("entry_header"),
    )
    declared_fields = (
        manifest.filter(has_role("metadata"))
        .join(field_metadata.filter(F.col("mandatory").isNotNull()), "file_id")
        .select(*sidecar_key, "field_name", "mandatory")
    )
    field_name = F.col("field_name")
    return (
        manifest.filter(is_clinical("values") & is_usable())
        .join(entry_files, ["export_dir", "file_path"], "left")
        .join(declared_fields, ["export_dir", "file_path"])
        .filter(F.array_contains("header", field_name) & is_field_name(field_name))
        .withColumn(
            "n_listed",
            F.count("*").over(
                Window.partitionBy("file_id", "entries_id", "field_name")
            ),
        )
        .select(
            "file_id",
            "export_dir",
            "file_path",
            "center",
            "organ",
            "export_date",
            "field_name",
            "mandatory",
            find_column_index(F.col("header"), field_name).alias("value_at"),
            F.when(
                F.array_contains("entry_header", field_name), F.col("entries_id")
            ).alias("entries_id"),
            find_column_index(F.col("entry_header"), field_name).alias("entry_at"),
            F.explode(F.sequence(F.lit(1), "n_listed")).alias("copy_no"),
        )
    )


def unpivot_fields(parsed: DataFrame, field_plan: DataFrame) -> DataFrame:
    """Join active value records to their entry records and unpivot them into facts using the field plan.

    Records are joined on patient and document, ignoring the container, so multiple matches fan out the facts.
    Fields missing from the sidecar use a separate row with a null ``entries_id`` and never fan out.
    """
    active_records = parsed.filter(is_active_record())
    sidecar_lookup = broadcast_if_small(
        field_plan.select("file_id", "entries_id").distinct()
    )
    values = active_records.join(sidecar_lookup, "file_id").select(
        *_ENTRY_JOIN_KEY,
        "file_id",
        "record_id",
        "container_id",
        "recorded_on",
        "status",
        "cells",
    )
    entries = active_records.select(
        F.col("file_id").alias("entries_id"),
        "patient_id",
        "document_id",
        F.col("cells").alias("entry_cells"),
    ).join(sidecar_lookup, "entries_id", "semi")
    joined = left_join_many_to_many(values, entries, _ENTRY_JOIN_KEY)
    return (
        null_safe_join(
            joined, broadcast_if_small(field_plan), ["file_id", "entries_id"]
        )
        .filter((F.col("copy_no") == 1) | F.col("entry_cells").isNotNull())
        .withColumns(
            {
                "field_value": F.get("cells", "value_at"),
                "entry_code": F.get("entry_cells", "entry_at"),
            }
        )
        .select(
            "export_dir",
            *(column for column in FACT_COLUMNS if column != "entry_label"),
        )
    )


def label_entries(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``entry_label`` from each export's dictionary. Duplicate codes produce duplicate facts."""
    labels = dictionary.select(
        "export_dir", F.col("code").alias("entry_code"), "entry_label"
    )
    return null_safe_join(
        facts, broadcast_if_small(labels), ["export_dir", "entry_code"], "left"
    )


class FormImport:
    """Lazily builds the tables for a single import.

    Args:
        parse_once: Stage the parsed records, which is worthwhile whenever all facts are needed. If False,
            ``accepted`` reads no entry sidecars and writes nothing.
    """

    def __init__(self, deliveries: Deliveries, parse_once: bool = True) -> None:
        self.deliveries = deliveries
        self.files = select_importable_files(deliveries.manifest)
        self._parse_once = parse_once

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed records of all ``files``; see ``parse_forms``."""
        return stage(parse_forms(self.deliveries.records(self.files), self.files))

    @cached_property
    def fields(self) -> DataFrame:
        return stage(
            build_field_plan(
                self.deliveries.manifest, self.deliveries.table("field_metadata")
            )
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        get_table = self.deliveries.table
        return stage(
            build_entry_state_dictionary(
                get_table("export_files"), get_table("entry_states")
            )
        )

    @cached_property
    def accepted(self) -> list[str]:
        """The names of the exports that produce at least ``MIN_FACTS_PER_EXPORT`` facts before labelling.

        Record count times field count is a lower bound that avoids the entry join for all but tiny exports.
        """
        if self._parse_once:
            run_concurrently(
                self.deliveries.spark, lambda: self.parsed, self._read_sidecars
            )
        record_counts = (
            self._kept_records(has_role("values")).groupBy("file_id").count()
        )
        fields = self.fields.filter(F.col("copy_no") == 1)
        counts_per_field = record_counts.join(broadcast_if_small(fields), "file_id")
        fact_counts = dict(
            counts_per_field.groupBy("export_dir").sum("count").collect()
        )
        if small_exports := [
            name
            for name, lower_bound in fact_counts.items()
            if lower_bound < MIN_FACTS_PER_EXPORT
        ]:
            fact_counts |= self._count_pairs(F.col("export_dir").isin(small_exports))
        return sorted(
            name for name, count in fact_counts.items() if count >= MIN_FACTS_PER_EXPORT
        )

    def is_accepted(self) -> Column:
        return F.col("export_dir").isin(self.accepted)

    def facts(self, file_filter: Column | None = None) -> DataFrame:
        """Return the facts of accepted exports with their ``export_dir``, optionally limited by ``file_filter``."""
        predicate = (
            self.is_accepted()
            if file_filter is None
            else self.is_accepted() & file_filter
        )
        parsed = (
            self.parsed
            if file_filter is None or self._parse_once
            else stage(self._kept_records(predicate))
        )
        return label_entries(
            unpivot_fields(parsed, self.fields.filter(predicate)), self.dictionary
        )

    def _read_sidecars(self) -> None:
        # Both tables share one scan of the sidecars. Trigger it first so that it does not run twice.
        self.deliveries.table("field_metadata")
        run_concurrently(
            self.deliveries.spark, lambda: self.fields, lambda: self.dictionary
        )

    def _kept_records(self, file_filter: Column) -> DataFrame:
        """Return the active parsed records of the matching files, or of all files if ``parse_once`` is set."""
        files = self.files.filter(file_filter)
        parsed = (
            self.parsed
            if self._parse_once
            else parse_forms(self.deliveries.records(files), files)
        )
        return parsed.filter(is_active_record())

    def _count_pairs(self, export_filter: Column) -> dict[str, int]:
        """Count the facts in exports that have a single value: one per matching entry record."""
        active_records = self._kept_records(export_filter)
        values = active_records.join(
            broadcast_if_small(self.fields.filter(export_filter)), "file_id"
        )
        entries = active_records.select(
            "document_id", "patient_id", F.col("file_id").alias("entries_id")
        )
        pairs = null_safe_join(
            entries,
            F.broadcast(values.select(*_ENTRY_JOIN_KEY, "export_dir")),
            _ENTRY_JOIN_KEY,
        )
        return dict(pairs.groupBy("export_dir").count().collect())
