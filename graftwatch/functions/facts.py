"""Fact table predicates and filters shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.model import (
    ENROLMENT_FORM_MARK,
    ENTRY_CODE_EMPTY,
    MANDATORY,
    STATUS_FINAL,
    VISIT_FORM_MARK,
)

SECTION = "section"
"""The partition column of a saved import, containing each fact's ``form_section``."""


def is_enrolment_form() -> Column:
    return F.col("file_path").contains(ENROLMENT_FORM_MARK)


def is_visit_form() -> Column:
    return F.col("file_path").contains(VISIT_FORM_MARK)


def form_section() -> Column:
    """Classify a fact as ``general`` (enrolment form), ``visit`` (visit form) or ``other``."""
    return (
        F.when(is_enrolment_form(), "general")
        .when(is_visit_form(), "visit")
        .otherwise("other")
    )


def filter_enrolment_facts(facts: DataFrame) -> DataFrame:
    return _prune_sections(facts, "general").filter(is_enrolment_form())


def filter_enrolment_and_visit_facts(facts: DataFrame) -> DataFrame:
    return _prune_sections(facts, "general", "visit").filter(
        is_enrolment_form() | is_visit_form()
    )


def is_final() -> Column:
    return F.col("status") == STATUS_FINAL


def is_required() -> Column:
    """Check whether the fact is a mandatory field of a final document. Completeness is measured on these facts."""
    return is_final() & (F.col("mandatory") == MANDATORY)


def is_missing() -> Column:
    """Check whether the entry code is null or marks the field as empty. The field value is never inspected."""
    return F.coalesce(F.col("entry_code") == ENTRY_CODE_EMPTY, F.lit(True))


def get_field_value(field_name: str) -> Column:
    """Return the fact's value if it belongs to the given field, otherwise null."""
    return F.when(F.col("field_name") == field_name, F.col("field_value"))


def _prune_sections(facts: DataFrame, *sections: str) -> DataFrame:
    return (
        facts.filter(F.col(SECTION).isin(*sections))
        if SECTION in facts.columns
        else facts
    )
