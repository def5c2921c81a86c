"""Checks that explain why samples are excluded from the counts or double-counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.text import strip_leading_zeros
from graftwatch.model import SAMPLE_FORMS
from graftwatch.operators.joins import null_safe_join
from graftwatch.operators.rows import union_all
from graftwatch.plans.samples.register import (
    filter_final_samples,
    has_center_and_organ,
    filter_active_samples,
)


def find_unmatched_samples(samples: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the patient ids of final samples with no matching centre and organ in the facts, and the likely reason.

    Facts and samples are aggregated together to one row per id, so a window partition holds only an id's variants.
    """
    combined = union_all(
        [
            facts.select("patient_id", has_center_and_organ().alias("placed")),
            filter_final_samples(samples),
        ]
    )
    counts_per_kind = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in SAMPLE_FORMS
    ]
    is_known = F.col("placed").isNotNull()
    normalized_id_window = Window.partitionBy(strip_leading_zeros(F.col("patient_id")))
    suggested_id = F.when(
        ~is_known,
        F.min(F.when(is_known, F.col("patient_id"))).over(normalized_id_window),
    )
    reason = (
        F.when(is_known, "no_center_or_organ")
        .when(F.col("suggested_id").isNotNull(), "leading_zeros")
        .otherwise("unknown_patient")
    )
    return (
        combined.groupBy("patient_id")
        .agg(F.bool_or("placed").alias("placed"), *counts_per_kind)
        .withColumn("suggested_id", suggested_id)
        .filter(~F.coalesce("placed", F.lit(False)))
        .unpivot(
            ["patient_id", "placed", "suggested_id"],
            list(SAMPLE_FORMS),
            "kind",
            "n_rows",
        )
        .filter(F.col("n_rows") > 0)
        .select("kind", "patient_id", "n_rows", reason.alias("reason"), "suggested_id")
    )


def find_type_code_problems(samples: DataFrame, types: DataFrame) -> DataFrame:
    """Return the type codes in use that are unmapped or map to multiple sample types in the code lists."""
    code_mappings = types.groupBy("kind", "type_code").agg(
        F.count("sample_type").alias("n_meanings"),
        F.sort_array(F.collect_set("sample_type")).alias("meanings"),
    )
    used_codes = (
        filter_active_samples(samples)
        .groupBy("kind", "type_code")
        .agg(F.count("*").alias("n_rows"))
    )
    n_meanings = F.coalesce("n_meanings", F.lit(0))
    return (
        null_safe_join(used_codes, code_mappings, ["kind", "type_code"], "left")
        .filter(n_meanings != 1)
        .select(
            "kind",
            "type_code",
            n_meanings.alias("n_meanings"),
            F.when(n_meanings > 0, F.array_join("meanings", "|")).alias("meanings"),
            "n_rows",
        )
    )
