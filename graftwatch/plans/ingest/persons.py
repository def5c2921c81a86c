"""Ingest person files, which hold attributes that are not tied to a form, such as sex and year of birth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.cells import find_matching_column_index
from graftwatch.functions.facts import filter_enrolment_facts, get_field_value
from graftwatch.functions.paths import PERSON_FILE, is_person_file
from graftwatch.model import RECORDED_HEADER
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.sources.manifest import PATIENT_HEADER
from graftwatch.sources.records import is_well_formed, split_records

# Maps each profile column to its header in the source files.
PROFILE_HEADERS = {
    "sex": "Geschlecht",
    "birth_year": "Geburtsjahr",
    "postal_area": "PLZ-Bereich",
    "consent": "Einwilligung",
    "study_arm": "Studienarm",
}


def person_attributes(forms: FormImport) -> DataFrame:
    """Unpivot the person files of accepted exports to one row per well-formed record and attribute."""
    is_readable = is_person_file(F.col("file_path")) & F.col("names_patient")
    files = forms.deliveries.manifest.filter(is_readable & forms.is_accepted())
    records = split_records(
        forms.deliveries.records(files),
        files,
        {"patient_id": find_matching_column_index(F.col("header"), PATIENT_HEADER)},
        keep=["export_dir", "export_date"],
    )
    field_name = F.col("field_name")
    attributes = files.select(
        "file_id", F.posexplode("header").alias("value_at", "field_name")
    ).filter(~field_name.rlike(PATIENT_HEADER) & (field_name != RECORDED_HEADER))
    return (
        records.filter(is_well_formed())
        .join(broadcast_if_small(attributes), "file_id")
        .select(
            "patient_id",
            "field_name",
            F.get("cells", "value_at").alias("field_value"),
            F.lit(PERSON_FILE).alias("source_file"),
            "export_dir",
            "export_date",
        )
    )


def get_latest_attributes(attributes: DataFrame) -> DataFrame:
    """Return one row per patient with the latest non-null value of each attribute."""
    version = F.struct("export_date", "field_value")
    latest_values = [
        F.max(F.when(get_field_value(header).isNotNull(), version))[
            "field_value"
        ].alias(column)
        for column, header in PROFILE_HEADERS.items()
    ]
    return (
        attributes.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*latest_values)
    )


def build_person_profiles(attributes: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each patient's latest attributes, with ``in_cohort`` set if the facts include their enrolment form."""
    enrolled = (
        filter_enrolment_facts(facts)
        .select("patient_id", F.lit(True).alias("in_cohort"))
        .distinct()
    )
    return (
        get_latest_attributes(attributes)
        .join(enrolled, "patient_id", "left")
        .fillna({"in_cohort": False})
    )
