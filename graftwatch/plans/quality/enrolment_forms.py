"""Pivot enrolment form facts back into a wide table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.facts import filter_enrolment_facts, get_field_value
from graftwatch.functions.text import parse_number, null_if_out_of_range
from graftwatch.model import DOCUMENT_KEY, TRANSPLANT_DATE_FIELD
from graftwatch.operators.reshape import pivot_unique
from graftwatch.operators.rows import with_columns_evaluated_once

# Maps each baseline column to its source field.
BASELINE_FIELDS = {
    "sex": "Sex",
    "birth_year": "BirthYear",
    "height": "Height",
    "weight": "Weight",
    "blood_group": "BloodGroup",
    "distance_km": "Distance_km",
}

# Plausible range for each baseline value. Sex is coded 1 for female and 2 for male.
PLAUSIBLE_RANGES = {
    "sex": (1, 2),
    "birth_year": (1900, 2100),
    "height": (100, 230),
    "weight": (20, 250),
    "blood_group": (1, 4),
    "distance_km": (0, 20_000),
}


def pivot_forms(facts: DataFrame) -> DataFrame:
    """Pivot to one row per document and delivery, keeping values as strings. Fields with conflicting values are null."""
    value_exprs = {
        "tx_date_text": F.when(
            F.col("field_name").contains(TRANSPLANT_DATE_FIELD), F.col("field_value")
        )
    }
    value_exprs |= {
        column: get_field_value(field) for column, field in BASELINE_FIELDS.items()
    }
    return pivot_unique(
        filter_enrolment_facts(facts), [*DOCUMENT_KEY, "export_date"], value_exprs
    )


def extract_baseline_values(facts: DataFrame) -> DataFrame:
    """Return enrolment facts with one column per baseline field, populated where the fact has a plausible value."""
    parsed = with_columns_evaluated_once(
        filter_enrolment_facts(facts), number=parse_number(F.col("field_value"))
    )
    return parsed.withColumns(
        {
            column: F.when(
                F.col("field_name") == field,
                null_if_out_of_range(F.col("number"), *PLAUSIBLE_RANGES[column]),
            )
            for column, field in BASELINE_FIELDS.items()
        }
    )


def find_shared_patient_ids(facts: DataFrame) -> DataFrame:
    """Return patient ids whose enrolment forms disagree on sex or birth year, due to placeholders, mix-ups or typos.

    All reports treat such an id as one person. ``n_documents`` distinguishes placeholders from data entry errors.
    """
    sexes = F.collect_set("sex")
    birth_years = F.collect_set(F.floor("birth_year").cast("int"))
    return (
        extract_baseline_values(
            facts.filter(
                F.col("field_name").isin(
                    BASELINE_FIELDS["sex"], BASELINE_FIELDS["birth_year"]
                )
            )
        )
        .groupBy("patient_id")
        .agg(
            F.count_distinct("document_id").alias("n_documents"),
            F.array_size(sexes).alias("n_sexes"),
            F.array_size(birth_years).alias("n_birth_years"),
            F.array_min(birth_years).alias("first_birth_year"),
            F.array_max(birth_years).alias("last_birth_year"),
        )
        .filter(
            F.col("patient_id").isNotNull()
            & (F.greatest("n_sexes", "n_birth_years") > 1)
        )
    )
