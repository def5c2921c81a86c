"""Import jobs that load a directory of exports into stored tables."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.functions.facts import SECTION, form_section
from graftwatch.model import FACT_COLUMNS
from graftwatch.operators.joins import estimate_size_in_bytes
from graftwatch.plans.ingest.checks import quarantined_records, unusable_files
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.plans.ingest.persons import person_attributes
from graftwatch.scratch import transient_scratch
from graftwatch.session import run_concurrently, shuffles_sized_for, small_tasks
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.export_folder import SAMPLE_TABLES, SIDECAR_TABLES, ExportFolder
from graftwatch.sources.manifest import has_role, is_clinical
from graftwatch.sources.store import Run, TableSet, get_result_set
from graftwatch.sources.tables import write_table
from graftwatch.study import TRANSPLANT_COHORT, Study
from graftwatch.writing import MAX_OPEN_FILES

log = logging.getLogger(__name__)

IMPORT_SET = "import"
LEDGER = "ledger"
OUTPUTS = (
    "facts",
    "person_attributes",
    "unusable_files",
    "quarantine",
    "malformed_sidecar_records",
)

# Partitioning by section enables partition pruning in the population and follow-up reports.
_PARTITIONS = {"facts": (SECTION, "export_date")}

# Up to this total size of parsed records, writing one file per task and partition would produce tiny files.
SMALL_IMPORT_BYTES = 256 * 1024 * 1024


def import_exports(
    exports: ExportFolder, result_dir: str, outputs: Collection[str] = OUTPUTS
) -> TableSet | None:
    """Import all exports and write the selected ``OUTPUTS``, replacing the previous run.

    Facts are written with a ledger so that ``import_new_exports`` can continue incrementally. Returns None
    and writes nothing if no export is accepted.
    """
    include_facts = "facts" in outputs
    forms = FormImport(exports, parse_once=include_facts)
    if not forms.accepted:
        log.warning(
            "None of the %d exports gives any facts; nothing was written",
            len(exports.export_dirs),
        )
        return None
    tables = get_result_set(exports.spark, result_dir, IMPORT_SET)
    with tables.begin() as run:
        _write_tables(
            run.replace,
            exports,
            forms,
            [*outputs, LEDGER] if include_facts else outputs,
        )
    if "unusable_files" in outputs and (
        n_unusable := tables.read("unusable_files").count()
    ):
        log.warning(
            "%d files were skipped because of their header; see the table unusable_files",
            n_unusable,
        )
    return tables


def bootstrap_from_archive(archive: DataFrame, result_dir: str) -> TableSet:
    """Seed the fact table for ``import_new_exports``, if absent, from archived facts that have no source files."""
    tables = get_result_set(archive.sparkSession, result_dir, IMPORT_SET)
    if "facts" not in tables.names():
        facts = archive.select(
            F.lit(None).cast("string").alias("export_dir"), *FACT_COLUMNS
        )
        with tables.begin() as run:
            run.replace("facts", _repartition_for_write(facts), _PARTITIONS["facts"])
    return tables


def import_new_exports(
    spark: SparkSession,
    input_dir: str,
    result_dir: str,
    study: Study = TRANSPLANT_COHORT,
    outputs: Collection[str] = OUTPUTS,
    quiet_for: timedelta | None = None,
) -> list[str]:
    """Incrementally import the exports that are not yet in the ledger, and return their names.

    Rows and ledger entries are committed atomically. A run interrupted before the commit changes nothing,
    and the next run retries the same exports. A processed export, accepted or not, is never listed, read
    or written again, so late-arriving files are not imported.

    Args:
        quiet_for: Defer an export to a later run if any of its files arrived within this interval.
    """
    tables = get_result_set(spark, result_dir, IMPORT_SET)
    processed = get_processed_exports(tables)
    exports = ExportFolder(spark, input_dir, study, skip=processed)
    if quiet_for and exports.export_dirs:
        exports = ExportFolder(
            spark,
            input_dir,
            study,
            skip=processed | _find_uploading_exports(exports, quiet_for),
        )
    if not exports.export_dirs:
        log.info("No new exports in %s", input_dir)
        return []
    with transient_scratch(), tables.begin() as run:
        append_exports(run, exports, outputs)
    return exports.export_dirs


def append_exports(
    run: Run, exports: ExportFolder, outputs: Collection[str] = OUTPUTS
) -> None:
    """Append the exports' rows and ledger entries. They become visible once the run is committed."""
    forms = FormImport(exports)
    log.info(
        "%d of %d new exports give facts", len(forms.accepted), len(exports.export_dirs)
    )
    _write_tables(run.append, exports, forms, [*outputs, LEDGER])


def get_processed_exports(tables: TableSet) -> set[str]:
    """Return the export names in the ledger, which has one row per delivery."""
    if LEDGER not in tables.names():
        return set()
    return {
        row.export_dir for row in tables.read(LEDGER).select("export_dir").collect()
    }


def get_import_progress(tables: TableSet) -> DataFrame:
    """Return the ledger with each export's fact and patient counts from the stored fact table."""
    if LEDGER not in tables.names():
        return tables.spark.createDataFrame(
            [], "export_dir string, accepted boolean, n_facts long, n_patients long"
        )
    export_counts = (
        tables.read("facts")
        .groupBy("export_dir")
        .agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
    )
    return tables.read(LEDGER).join(export_counts, "export_dir", "left").fillna(0)


def land_exports(exports: ExportFolder, data_dir: str) -> None:
    """Load the exports into landing tables in a new data directory, and import their facts as its archive.

    All queries can then run on these tables without re-reading the source files.
    """
    raw_files = exports.manifest.filter(
        is_clinical("values", "entries") | has_role("persons")
    )
    write_table(exports.records(raw_files), data_dir, "export_records")
    for name in ("export_files", *SIDECAR_TABLES, *SAMPLE_TABLES):
        write_table(exports.table(name), data_dir, name)
    write_table(
        FormImport(LandedTables(exports.spark, data_dir, exports.study)).facts(),
        data_dir,
        "form_facts",
    )


def _find_uploading_exports(exports: ExportFolder, quiet_for: timedelta) -> set[str]:
    """Return the exports that are empty or received a file within ``quiet_for``. Arrival times are in UTC."""
    cutoff = F.lit(f"{datetime.now(UTC) - quiet_for:%Y-%m-%d %H:%M:%S}").cast(
        "timestamp_ntz"
    )
    with transient_scratch():
        upload_status = (
            exports.manifest.groupBy("export_dir")
            .agg(F.max("arrived_at") <= cutoff)
            .collect()
        )
    return set(exports.export_dirs) - {
        name for name, is_complete in upload_status if is_complete
    }


def _write_tables(
    write: Callable[..., None],
    exports: ExportFolder,
    forms: FormImport,
    names: Collection[str],
) -> None:
    builders = {
        "facts": lambda: _prepare_facts_for_write(forms),
        "person_attributes": lambda: person_attributes(forms),
        "unusable_files": lambda: unusable_files(exports.manifest),
        "quarantine": lambda: quarantined_records(
            forms.parsed, forms.parsed, forms.files
        ),
        "malformed_sidecar_records": exports.malformed_sidecar_records,
        LEDGER: lambda: _build_ledger(exports, forms),
    }

    def build_and_write(name: str) -> None:
        write(name, builders[name](), _PARTITIONS.get(name, ()))

    with shuffles_sized_for(
        forms.parsed if "facts" in names else forms.files
    ), small_tasks(exports.spark):
        run_concurrently(
            exports.spark, *(partial(build_and_write, name) for name in names)
        )


def _prepare_facts_for_write(forms: FormImport) -> DataFrame:
    """Add the section and repartition. Large imports skip the shuffle if a task can keep one file open per partition."""
    partitions = (
        forms.fields.withColumn(SECTION, form_section())
        .select(*_PARTITIONS["facts"])
        .distinct()
    )
    if (
        estimate_size_in_bytes(forms.parsed) > SMALL_IMPORT_BYTES
        and partitions.count() <= MAX_OPEN_FILES
    ):
        return forms.facts().withColumn(SECTION, form_section())
    return _repartition_for_write(forms.facts())


def _repartition_for_write(facts: DataFrame) -> DataFrame:
    """Add the section column and rebalance so each task writes part of one partition or a few small ones."""
    return facts.withColumn(SECTION, form_section()).hint(
        "rebalance", *_PARTITIONS["facts"]
    )


def _build_ledger(exports: ExportFolder, forms: FormImport) -> DataFrame:
    export_dirs = F.lit(exports.export_dirs).cast("array<string>")
    export_names = exports.spark.range(1, numPartitions=1).select(
        F.explode(export_dirs).alias("export_dir")
    )
    return export_names.withColumn("accepted", forms.is_accepted())
