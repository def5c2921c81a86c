"""Infection reports on the archived facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftwatch.plans.infections import outcomes
from graftwatch.sources.tables import read_facts
from graftwatch.study import DATA_LOCK_DATE


def infection_incidence(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return infections per 1,000 observed patient-days by centre, organ, infection type and time since transplant."""
    return outcomes.compute_incidence(
        outcomes.build_infection_observations(read_facts(spark, data_dir), cutoff)
    )


def infection_free_survival(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return infection-free survival per organ, accounting for right-censored follow-up."""
    return outcomes.compute_infection_free_survival(
        outcomes.build_infection_observations(read_facts(spark, data_dir), cutoff)
    )
