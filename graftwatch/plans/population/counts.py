"""Enrolment counts. A patient counts as enrolled as soon as an enrolment form exists, in any status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.facts import (
    filter_enrolment_facts,
    is_final,
    is_enrolment_form,
)
from graftwatch.functions.ratios import percentage
from graftwatch.model import ENROLMENT_KEY
from graftwatch.operators.reshape import crosstab
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study

UNKNOWN_ORGAN = "NA"


def enrolments(facts: DataFrame) -> DataFrame:
    return filter_enrolment_facts(facts).select(*ENROLMENT_KEY).distinct()


def cohort_counts(facts: DataFrame) -> DataFrame:
    """Count patients per centre and organ. All null patient ids together count as one patient."""
    return enrolments(facts).groupBy("center", "organ").agg(F.count("*").alias("n"))


def cohort_crosstab(counts: DataFrame, study: Study = TRANSPLANT_COHORT) -> DataFrame:
    """Pivot ``cohort_counts`` to centre by organ, with totals. A patient with two organs counts twice in the totals."""
    return crosstab(counts, "center", "organ", study.organs)


def find_multi_organ_patients(facts: DataFrame, n_organs: int = 2) -> DataFrame:
    """Return the patients enrolled with exactly ``n_organs`` organs at one centre. Null counts as an organ."""
    per_patient = (
        enrolments(facts)
        .groupBy("patient_id", "center")
        .agg(F.count("*").alias("n_organs"))
    )
    return per_patient.filter(F.col("n_organs") == n_organs)


def count_organ_combinations(facts: DataFrame) -> DataFrame:
    """Count the patients enrolled with each combination of organs at one centre, and rank by that count."""
    organs = F.array_join(
        F.sort_array(F.collect_list(F.coalesce("organ", F.lit(UNKNOWN_ORGAN)))), "+"
    )
    return (
        enrolments(facts)
        .groupBy("patient_id", "center")
        .agg(organs.alias("organs"))
        .groupBy("organs")
        .agg(F.count("*").alias("n_patients"))
        .withColumn(
            "rank_no",
            F.row_number().over(Window.orderBy(F.desc("n_patients"), "organs")),
        )
    )


def form_coverage(facts: DataFrame, study: Study = TRANSPLANT_COHORT) -> DataFrame:
    """Compute the percentage of enrolments with each clinical form. Field completeness cannot detect absent forms."""
    forms = list(study.clinical_forms)
    # Per form: null if the enrolment lacks it, else whether it is final.
    form_states = [
        F.bool_or(F.when(F.col("form") == form, is_final())) for form in forms
    ]
    return (
        with_form(facts, study)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.bool_or(is_enrolment_form()).alias("enrolled"),
            F.array(*form_states).alias("states"),
        )
        .filter("enrolled")
        .select("center", "organ", F.posexplode("states").alias("form_at", "is_final"))
        .groupBy("center", "organ", F.get(F.lit(forms), "form_at").alias("form"))
        .agg(
            F.count("*").alias("n_enrolments"),
            F.count("is_final").alias("n_with_form"),
            F.count_if("is_final").alias("n_final"),
        )
        .withColumn(
            "coverage_pct", percentage(F.col("n_with_form"), F.col("n_enrolments"))
        )
    )
