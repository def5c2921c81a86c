"""Document-level completeness. Each field is counted once, regardless of duplicate deliveries.

A document's facts are partially aggregated into two sets of field names before the shuffle. Their size is
bounded by the number of form fields, so they stay small even for documents with many duplicate rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import sum_where
from graftwatch.functions.facts import is_missing, is_required
from graftwatch.model import BY_DOCUMENT, DOCUMENT_KEY
from graftwatch.operators.rows import explode_literals
from graftwatch.plans.completeness.rates import completeness_columns
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study


def field_set_aggregates() -> list[Column]:
    """Return aggregates for a group's sorted ``required`` fields and the ``open`` subset that no fact populates."""
    required = F.collect_set(F.when(is_required(), F.col("field_name")))
    populated = F.collect_set(
        F.when(is_required() & ~is_missing(), F.col("field_name"))
    )
    return [
        F.sort_array(required).alias("required"),
        F.sort_array(F.array_except(required, populated)).alias("open"),
    ]


def get_document_versions(facts: DataFrame) -> DataFrame:
    """Compute ``field_set_aggregates`` per document and export date. The sets are empty for non-final versions."""
    return facts.groupBy(*BY_DOCUMENT, "export_date").agg(*field_set_aggregates())


def find_incomplete_documents(facts: DataFrame) -> DataFrame:
    """Return documents whose latest version is final but has missing mandatory fields, listing those fields."""
    latest_first_window = Window.partitionBy(*BY_DOCUMENT).orderBy(
        F.desc_nulls_last("export_date")
    )
    return (
        get_document_versions(facts)
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter((F.col("age") == 1) & (F.array_size("open") > 0))
        .select(
            *DOCUMENT_KEY,
            "export_date",
            F.array_size("required").cast("long").alias("n_mandatory"),
            F.array_size("open").cast("long").alias("n_open"),
            F.array_join("open", "|").alias("open_fields"),
        )
    )


def completeness_as_of(facts: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time completeness per centre and organ, using the document versions current on each date."""
    replaced_on = F.lead("export_date").over(
        Window.partitionBy(*BY_DOCUMENT).orderBy("export_date")
    )
    as_of = F.col("as_of")
    is_current = (F.col("export_date") <= as_of) & F.coalesce(
        as_of < F.col("replaced_on"), F.lit(True)
    )
    return (
        get_document_versions(facts.filter(F.col("export_date") <= max(as_of_dates)))
        .withColumns(
            {"n_required": F.array_size("required"), "n_open": F.array_size("open")}
        )
        .withColumn("replaced_on", replaced_on)
        .filter(F.col("n_required") > 0)
        .withColumn("as_of", explode_literals(as_of_dates))
        .filter(is_current)
        .groupBy("as_of", "center", "organ")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_required").alias("n_facts"),
            F.sum("n_open").alias("n_missing"),
        )
        .select("as_of", "center", "organ", "n_documents", *completeness_columns())
    )


def missing_field_pairs(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Count how often two mandatory fields of a form are both missing. Lift above 1 means more often than chance.

    Delivered form instances (``n_sheets``) are first counted per pattern of required and missing fields. Only
    distinct patterns are exploded into field pairs, so that step does not grow with the number of patients.
    """
    patterns = (
        with_form(facts.filter(is_required()), study)
        .groupBy(*BY_DOCUMENT, "export_date", "form")
        .agg(*field_set_aggregates())
        .groupBy("form", "required", "open")
        .count()
    )
    a_is_missing, b_is_missing = (
        F.array_contains("open", F.col(field)) for field in ("field_a", "field_b")
    )
    pattern_count = F.col("count")
    lift = F.try_divide(
        F.col("n_both").cast("double") * F.col("n_sheets"),
        F.col("n_a").cast("double") * F.col("n_b"),
    )
    return (
        patterns.select("*", F.posexplode("required").alias("a_at", "field_a"))
        .withColumn(
            "field_b",
            F.explode(F.slice("required", F.col("a_at") + 2, F.array_size("required"))),
        )
        .groupBy("form", "field_a", "field_b")
        .agg(
            F.sum(pattern_count).alias("n_sheets"),
            sum_where(pattern_count, a_is_missing).alias("n_a"),
            sum_where(pattern_count, b_is_missing).alias("n_b"),
            sum_where(pattern_count, a_is_missing & b_is_missing).alias("n_both"),
        )
        .withColumn("lift", lift)
    )
