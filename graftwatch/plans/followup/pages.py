"""The follow-up report reshaped for display. Its size depends only on the number of centres, organs and milestones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.ratios import min_max_score
from graftwatch.plans.followup.adherence import REPORT_KEY
from graftwatch.study import STANDARD_SCHEDULE, Schedule

# Chart label for each count column, in plotting order.
INDICATORS = {"expected": "SOLL", "actual": "IST"}


def build_organ_pages(report: DataFrame) -> DataFrame:
    """Return the page number, title and centre count for each organ with follow-up data."""
    return (
        report.select("organ", "center")
        .distinct()
        .groupBy("organ")
        .agg(F.count("*").alias("n_centers"))
        .withColumn(
            "page_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("organ")))
        )
        .withColumn(
            "title", F.concat(F.lit("Organ: "), F.coalesce("organ", F.lit("NA")))
        )
    )


def series(report: DataFrame) -> DataFrame:
    """Unpivot the expected and actual counts into a long-format chart series."""
    labels = list(INDICATORS.values())
    rank = F.array_position(F.lit(labels), F.col("indicator")).cast("int")
    return (
        report.withColumnsRenamed(INDICATORS)
        .unpivot(list(REPORT_KEY), labels, "indicator", "patients")
        .select(
            "center",
            "organ",
            "indicator",
            "milestone",
            rank.alias("indicator_rank"),
            "patients",
        )
    )


def build_scorecard(
    report: DataFrame, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Pivot to one row per organ and centre. Scores are min-max scaled from the worst centre (0) to the best (1)."""
    scored = report.withColumn(
        "score",
        min_max_score(F.col("performance"), Window.partitionBy("organ", "milestone")),
    )
    pivot_columns = [
        F.max(F.when(F.col("milestone") == month, F.col(measure))).alias(
            f"{measure}_{month}"
        )
        for month in schedule.months
        for measure in ("actual", "expected", "performance", "score")
    ]
    return scored.groupBy("organ", "center").agg(*pivot_columns)
