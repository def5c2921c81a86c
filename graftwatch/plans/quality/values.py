"""Profiling and consistency checks for field values. These reports count facts without deduplicating them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import frequent_items, sum_where
from graftwatch.functions.dates import parse_form_date
from graftwatch.functions.facts import is_final, is_missing
from graftwatch.functions.text import parse_number
from graftwatch.model import ENTRY_CODE_EMPTY, MANDATORY
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.plans.completeness.rates import roll_up_counts
from graftwatch.scratch import stage
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study


def count_entry_code_contradictions(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Count entry codes that contradict the value, are null or have no label, per centre, form and field."""
    code = F.col("entry_code")
    has_value = F.coalesce(F.trim("field_value") != "", F.lit(False))
    conditions = {
        "n_facts": F.lit(True),
        "n_value_but_missing": has_value & (code == ENTRY_CODE_EMPTY),
        "n_empty_but_filled": ~has_value & (code != ENTRY_CODE_EMPTY),
        "n_uncoded": code.isNull(),
        "n_unlabelled": code.isNotNull() & F.col("entry_label").isNull(),
    }
    counts_per_file = facts.groupBy("center", "file_path", "field_name").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return (
        with_form(counts_per_file, study)
        .groupBy("center", "form", "field_name")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def find_mandatory_flag_conflicts(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Return fields that are mandatory in only some final documents, per centre and non-mandatory flag value.

    Completeness excludes these facts, so the centre's rate does not reflect their ``n_missing`` missing values.
    """
    is_mandatory = F.col("mandatory") == MANDATORY
    counts_per_file = (
        facts.filter(is_final())
        .groupBy("file_path", "field_name", "center", "mandatory")
        .agg(F.count("*").alias("n_facts"), F.count_if(is_missing()).alias("n_missing"))
    )
    n_mandatory = F.sum(F.when(is_mandatory, F.col("n_facts"))).over(
        Window.partitionBy("form", "field_name")
    )
    return (
        roll_up_counts(
            with_form(counts_per_file, study),
            "form",
            "field_name",
            "center",
            "mandatory",
        )
        .withColumn("n_mandatory_elsewhere", n_mandatory)
        .filter(~is_mandatory & F.col("n_mandatory_elsewhere").isNotNull())
    )


def field_profile(facts: DataFrame, study: Study = TRANSPLANT_COHORT) -> DataFrame:
    """Build a data dictionary with summary statistics for numeric, date and text values, per form and field.

    Facts are pre-aggregated by value, which distributes a large field across many tasks and ensures that each
    distinct string is parsed only once.
    """
    value, n = F.col("field_value"), F.col("count")
    value_counts = with_form(facts, study).groupBy("form", "field_name", value).count()
    return (
        with_columns_evaluated_once(
            value_counts, number=parse_number(value), day=parse_form_date(value)
        )
        .groupBy("form", "field_name")
        .agg(
            F.sum(n).alias("n_facts"),
            sum_where(n, value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            sum_where(n, F.col("number").isNotNull()).alias("n_numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            sum_where(n, F.col("day").isNotNull()).alias("n_dates"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), F.struct(-n, value)))["field_value"].alias(
                "top_value"
            ),
        )
    )


def find_frequent_values(facts: DataFrame, min_support: float = 0.015) -> DataFrame:
    """Return values with an estimated share of at least ``min_support``, using a frequent-items sketch per field.

    The sketch has a fixed size, and the error in each estimated share is below ``min_support / 6``.
    """
    top_items = frequent_items(F.col("field_value"), one_in=int(2 / min_support))
    return (
        facts.filter(F.col("field_value").isNotNull())
        .groupBy("field_name")
        .agg(F.count("*").alias("n_values"), top_items.alias("top"))
        .select(
            "field_name", "n_values", F.inline("top").alias("field_value", "estimate")
        )
        .filter(F.col("estimate") >= min_support * F.col("n_values"))
        .select("field_name", "field_value", "n_values", "estimate")
    )


def count_coded_values(
    facts: DataFrame,
    code_lists: DataFrame,
    manifest: DataFrame,
    study: Study = TRANSPLANT_COHORT,
) -> DataFrame:
    """Count the values of coded fields in final documents and decode them using each form's combined code lists."""
    field_key = ["form", "field_name"]
    code_lookup = stage(
        code_lists.join(manifest.select("file_id", "form"), "file_id")
        .dropna(subset=[*field_key, "code"])
        .groupBy(*field_key, "code")
        .agg(F.lit(True).alias("listed"), F.min("meaning").alias("meaning"))
    )
    return (
        with_form(facts.filter(is_final() & F.col("field_value").isNotNull()), study)
        .join(broadcast_if_small(code_lookup.select(*field_key)), field_key, "semi")
        .groupBy(*field_key, F.col("field_value").alias("code"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
        .join(broadcast_if_small(code_lookup), [*field_key, "code"], "left")
        .fillna({"listed": False})
        .select(*field_key, "code", "listed", "meaning", "n_facts", "n_patients")
    )
