"""Nightly refresh: ingest an export folder, save all reports and compute their headline metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.model import BLOOD_SAMPLE, OTHER_SAMPLE
from graftwatch.operators.rows import explode_literals, union_all
from graftwatch.plans.completeness.jobs import save_completeness
from graftwatch.plans.dashboard.pages import save_pages
from graftwatch.plans.followup.jobs import save_followup
from graftwatch.plans.ingest.jobs import IMPORT_SET, import_exports
from graftwatch.plans.population.jobs import save_population
from graftwatch.plans.samples.jobs import save_biosamples
from graftwatch.plans.samples.register import DIMENSIONS
from graftwatch.scratch import transient_scratch
from graftwatch.session import run_concurrently, shuffles_sized_for, small_tasks
from graftwatch.sources.export_folder import ExportFolder
from graftwatch.sources.manifest import is_sample_form
from graftwatch.sources.store import read_results, get_result_set
from graftwatch.study import TRANSPLANT_COHORT, Study

# Metric name -> (result set, table, SQL aggregate expression).
HEADLINE_METRICS = {
    "facts": (IMPORT_SET, "facts", "count(*)"),
    "person_attributes": (IMPORT_SET, "person_attributes", "count(*)"),
    "enrolments": ("population", "crosstab", "sum(total) FILTER (WHERE is_total)"),
    "two_organ_patients": ("population", "two_organ_patients", "count(*)"),
    "blood_samples": (
        "biosamples",
        "counts",
        f"sum(n) FILTER (WHERE kind = '{BLOOD_SAMPLE}') DIV {len(DIMENSIONS)}",
    ),
    "other_samples": (
        "biosamples",
        "counts",
        f"sum(n) FILTER (WHERE kind = '{OTHER_SAMPLE}') DIV {len(DIMENSIONS)}",
    ),
    "visits_actual": ("followup", "report", "sum(actual)"),
    "visits_expected": ("followup", "report", "sum(expected)"),
    "followup_organs": ("followup", "report", "count(DISTINCT struct(organ))"),
    "fields_ok": ("completeness", "by_form", "sum(n_ok)"),
    "fields_missing": ("completeness", "by_form", "sum(n_missing)"),
}


def refresh_dashboard(
    spark: SparkSession,
    input_dir: str,
    result_dir: str,
    cutoff: date | None = None,
    study: Study = TRANSPLANT_COHORT,
) -> DataFrame:
    """Import the exports once, run the four reports on the saved facts, and return the headline metrics.

    If the exports yield no facts, the previous results are left unchanged and every metric is 0.
    """
    with transient_scratch():
        exports = ExportFolder(spark, input_dir, study)
        imported = import_exports(exports, result_dir)
        if imported is None:
            return spark.range(1).select(
                explode_literals(HEADLINE_METRICS).alias("metric"),
                F.lit(0).cast("long").alias("amount"),
            )
        save_reports(exports, imported.read("facts"), result_dir, cutoff)
    return compute_headline_metrics(spark, result_dir)


def run_reports_from_saved_import(
    spark: SparkSession,
    input_dir: str,
    result_dir: str,
    cutoff: date | None = None,
    study: Study = TRANSPLANT_COHORT,
) -> None:
    """Run the reports on previously saved facts. Only the sample forms are read from the exports.

    Raises FileNotFoundError, and writes nothing, if no facts are saved.
    """
    facts = get_result_set(spark, result_dir, IMPORT_SET).read("facts")
    with transient_scratch():
        save_reports(
            ExportFolder(spark, input_dir, study, only=is_sample_form()),
            facts,
            result_dir,
            cutoff,
        )


def save_reports(
    exports: ExportFolder, facts: DataFrame, result_dir: str, cutoff: date | None = None
) -> None:
    """Overwrite the population, biosample, follow-up and completeness result sets, and the dashboard page tables.

    Each result set records the cut-off, which defaults to today.
    """
    cutoff, study = cutoff or date.today(), exports.study
    with shuffles_sized_for(facts), small_tasks(exports.spark):
        run_concurrently(
            exports.spark,
            lambda: save_population(facts, result_dir, study, cutoff),
            lambda: save_biosamples(exports, facts, result_dir, cutoff),
            lambda: save_followup(facts, result_dir, cutoff, study.schedule),
            lambda: save_completeness(facts, result_dir, cutoff),
        )
    save_pages(exports.spark, result_dir, cutoff, study)


def compute_headline_metrics(spark: SparkSession, result_dir: str) -> DataFrame:
    """Compute ``HEADLINE_METRICS`` from the saved results, as ``(metric, amount)`` rows."""
    results = read_results(spark, result_dir)
    return union_all(
        results[set_name][table].agg(
            F.lit(metric).alias("metric"),
            F.zeroifnull(F.expr(agg_expr)).alias("amount"),
        )
        for metric, (set_name, table, agg_expr) in HEADLINE_METRICS.items()
        if table in results[set_name]
    )
