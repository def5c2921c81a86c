"""Cross-report queries over the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftwatch.plans.dashboard import scorecard
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.tables import read_facts
from graftwatch.study import DATA_LOCK_DATE


def center_scorecard(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Return enrolment, sample, follow-up and completeness metrics per centre."""
    return scorecard.center_scorecard(
        read_facts(spark, data_dir), LandedTables(spark, data_dir), cutoff
    )
