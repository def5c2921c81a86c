"""Column expressions that derive metadata from the path of a delivered file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from graftwatch.functions.text import first_match
from graftwatch.model import SAMPLE_FORMS
from graftwatch.study import Study

# Maps the suffix of each of a form's three sidecar files to its role.
SIDECAR_ROLES = {"(E).csv": "entries", "(M).csv": "metadata", "(C).csv": "codes"}

# Substrings that identify entry-state files, person files, and the laboratory folder whose person files are ignored.
ENTRY_STATES_MARK = "EntryStates"
PERSON_FILE = "Personenvariablen"
LABORATORY_MARK = "LabBio"

# Display labels for forms with abbreviated file names. The spelling matches the study's existing reports.
FORM_CAPTIONS = (
    ("AntiInf", "Antinfectiouse prophylaxis"),
    ("Bacteri", "Bacterial complications"),
    ("Parasi", "Parasite complications"),
)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def to_values_path(path: Column) -> Column:
    """Strip any sidecar tag from the path, e.g. ``X(E).csv`` becomes ``X.csv``."""
    untagged = F.regexp_replace(path, r"\([EMC]\)\.csv\z", ".csv")
    return F.when(path.endswith(").csv"), untagged).otherwise(path)


def extract_form_name(path: Column, study: Study) -> Column:
    """Extract the canonical clinical or sample form name from a path returned by ``to_values_path``."""
    forms = (*study.clinical_forms, *SAMPLE_FORMS.values())
    aliases = (*zip(forms, forms), *study.form_spellings)
    return first_match(
        path, [(f"{alias}.csv", form) for alias, form in aliases], F.endswith
    )


def is_entry_state_file(path: Column) -> Column:
    return base_name(path).contains(ENTRY_STATES_MARK)


def is_person_file(path: Column) -> Column:
    return base_name(path).contains(f"{PERSON_FILE}.csv") & ~path.contains(
        LABORATORY_MARK
    )


def file_role(path: Column, form: Column) -> Column:
    """Classify a file as values, entries, metadata, codes, entry_states, persons or other."""
    role_in_form = F.coalesce(
        first_match(path, SIDECAR_ROLES.items(), F.endswith), F.lit("values")
    )
    return (
        F.when(form.isNotNull(), role_in_form)
        .when(is_entry_state_file(path), "entry_states")
        .when(is_person_file(path), "persons")
        .otherwise("other")
    )


def form_label(path: Column) -> Column:
    """Return a form file's display label for the completeness reports."""
    default_label = F.translate(
        F.replace(path, F.lit("_Reci"), F.lit("Reci")), "_", " "
    )
    return F.coalesce(first_match(default_label, FORM_CAPTIONS), default_label)
