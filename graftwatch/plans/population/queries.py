"""Population reports on the archived facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftwatch.plans.population import counts, recruitment, sketches
from graftwatch.plans.population.jobs import add_patient_sketches, save_population
from graftwatch.sources.tables import read_facts

LAST_COMPLETE_WEEK = date(2024, 3, 24)
"""The last week of the archive for which every centre has delivered."""


def population_summary(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Run the population job, and return its crosstab of patients by centre and organ."""
    return save_population(read_facts(spark, data_dir), result_dir).read("crosstab")


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled patients per centre and organ."""
    return counts.cohort_counts(read_facts(spark, data_dir))


def cohort_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate patients by centre and organ with totals, without saving the result."""
    return counts.cohort_crosstab(cohort_counts(spark, data_dir))


def multi_organ_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with exactly two organs at one centre, who are double-counted in the totals."""
    return counts.find_multi_organ_patients(read_facts(spark, data_dir))


def organ_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per organ combination, ranked by descending count."""
    return counts.count_organ_combinations(read_facts(spark, data_dir))


def form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of enrolled patients who have each clinical form."""
    return counts.form_coverage(read_facts(spark, data_dir))


def enrolment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative weekly count of enrolment forms per centre."""
    return recruitment.enrolment_trend(read_facts(spark, data_dir))


def enrolment_weekly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centre's weekly enrolment rate, including weeks with no enrolments."""
    return recruitment.compute_weekly_rate(
        recruitment.count_weekly_enrolments(read_facts(spark, data_dir))
    )


def enrolment_forecast(
    spark: SparkSession, data_dir: str, last_week: date = LAST_COMPLETE_WEEK
) -> DataFrame:
    """Forecast each centre's enrolments a year ahead, from the trend of the two years up to ``last_week``."""
    return recruitment.forecast_enrolments(
        recruitment.count_weekly_enrolments(read_facts(spark, data_dir)), last_week
    )


def approx_patient_counts(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Store a sketch per centre and delivery, and estimate the cumulative distinct patients after each delivery."""
    return sketches.estimate_patient_counts(
        add_patient_sketches(read_facts(spark, data_dir), result_dir)
    )
