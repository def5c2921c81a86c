"""File manifest: classifies each delivered file by its path and header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.cells import parse_header, find_matching_columns
from graftwatch.functions.dates import parse_folder_date
from graftwatch.functions.paths import (
    SIDECAR_ROLES,
    file_role,
    extract_form_name,
    to_values_path,
)
from graftwatch.functions.text import first_match
from graftwatch.model import (
    CONTAINER_HEADER,
    DOCUMENT_HEADER,
    PATIENT_PREFIX,
    SAMPLE_FORMS,
    STATUS_HEADER,
)
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.study import TRANSPLANT_COHORT, Study

PATIENT_HEADER = f"(?i)^{PATIENT_PREFIX}"

MANIFEST_COLUMNS = (
    "export_dir",
    "file_path",
    "center",
    "organ",
    "export_date",
    "form",
    "file_role",
    "parent_path",
)


def with_form(df: DataFrame, study: Study) -> DataFrame:
    """Add a ``form`` column derived from the ``file_path`` of each file or fact, or null if no form matches."""
    paths_df = df.withColumn("_values_path", to_values_path(F.col("file_path")))
    return with_columns_evaluated_once(
        paths_df, form=extract_form_name(F.col("_values_path"), study)
    ).drop("_values_path")


def describe_files(files: DataFrame, study: Study = TRANSPLANT_COHORT) -> DataFrame:
    """Add the ``MANIFEST_COLUMNS`` and three header metadata columns to a file list.

    ``header`` is the array of column names. ``names_patient`` is true if it has exactly one patient column and
    no null or duplicate names. ``usable`` additionally requires the document, container and status columns.
    """
    path = F.col("file_path")
    folder = F.col("export_dir")
    header = F.col("header")
    parsed = with_columns_evaluated_once(
        with_form(files, study), header=parse_header(F.col("header_text"))
    )
    has_unique_names = F.array_size(
        F.array_distinct(F.array_compact(header))
    ) == F.array_size(header)
    manifest = with_columns_evaluated_once(
        parsed,
        center=first_match(folder, study.center_rules),
        organ=first_match(path, study.organ_rules),
        export_date=parse_folder_date(folder),
        file_role=file_role(path, F.col("form")),
        names_patient=header.isNotNull()
        & has_unique_names
        & (F.array_size(find_matching_columns(header, PATIENT_HEADER)) == 1),
    )
    missing_columns = F.array_except(
        F.lit([DOCUMENT_HEADER, CONTAINER_HEADER, STATUS_HEADER]), header
    )
    return manifest.withColumns(
        {
            "parent_path": F.when(
                has_role(*SIDECAR_ROLES.values()), to_values_path(path)
            ),
            "usable": F.col("names_patient") & (F.array_size(missing_columns) == 0),
        }
    )


def has_role(*roles: str) -> Column:
    return F.col("file_role").isin(*roles)


def is_sample_form() -> Column:
    return F.col("form").isin(*SAMPLE_FORMS.values())


def is_clinical(*roles: str) -> Column:
    """Return a predicate matching clinical form files with one of the given roles."""
    return has_role(*roles) & ~is_sample_form()


def is_usable() -> Column:
    return F.col("usable")
