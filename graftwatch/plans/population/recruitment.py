"""Enrolment over time. Weeks start on Sunday; window functions only process one row per centre and week."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from graftwatch.functions.dates import entry_date, week_start
from graftwatch.functions.facts import filter_enrolment_facts
from graftwatch.model import ENROLMENT_KEY


def get_enrolment_entries(facts: DataFrame) -> DataFrame:
    """Return the enrolment key and the unparsed entry date of every enrolment form fact."""
    return filter_enrolment_facts(facts).select(*ENROLMENT_KEY, "recorded_on")


def weekly_entries(distinct_entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``get_enrolment_entries`` rows per key and week. An unparseable entry date gives a null week."""
    week = week_start(entry_date(F.col("recorded_on"))).alias("week_start")
    return distinct_entries.groupBy(*keys, week).agg(F.count("*").alias("n"))


def enrolment_trend(facts: DataFrame) -> DataFrame:
    """Return ``weekly_entries`` per centre with a cumulative sum, in which the null week is ordered last.

    A patient whose form has two entry dates counts twice, so the final total can exceed ``cohort_counts``.
    """
    weekly_counts = weekly_entries(get_enrolment_entries(facts).distinct(), ["center"])
    return weekly_counts.withColumn("cumulative", F.sum("n").over(_weekly_window()))


def count_weekly_enrolments(facts: DataFrame) -> DataFrame:
    """Count each enrolment once, in the week of its earliest parseable entry date."""
    first_entry_date = F.min(entry_date(F.col("recorded_on"))).alias("started")
    return (
        filter_enrolment_facts(facts)
        .groupBy(*ENROLMENT_KEY)
        .agg(first_entry_date)
        .filter(F.col("started").isNotNull())
        .groupBy("center", week_start(F.col("started")).alias("week_start"))
        .agg(F.count("*").alias("n_new"))
    )


def compute_weekly_rate(weekly_counts: DataFrame) -> DataFrame:
    """Zero-fill missing weeks in ``count_weekly_enrolments``, and add a cumulative sum and four-week moving average."""
    fill_until = F.coalesce(
        F.date_sub(F.lead("week_start").over(_weekly_window()), 7), "week_start"
    )
    filled = (
        weekly_counts.withColumn("days", F.datediff(fill_until, "week_start"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "days", F.lit(7))))
        .select(
            "center",
            F.date_add("week_start", "offset").alias("week_start"),
            F.when(F.col("offset") == 0, F.col("n_new")).otherwise(0).alias("n_new"),
        )
    )
    return filled.withColumns(
        {
            "cumulative": F.sum("n_new").over(_weekly_window()),
            "mean_4_weeks": F.avg("n_new").over(_weekly_window().rowsBetween(-3, 0)),
        }
    )


def forecast_enrolments(
    weekly_counts: DataFrame,
    last_week: date,
    weeks_fitted: int = 104,
    weeks_ahead: int = 52,
) -> DataFrame:
    """Extrapolate each centre's least-squares linear trend, fitted to the ``weeks_fitted`` weeks up to ``last_week``.

    The week index is centred on the fitted period, so the trend is the mean plus the slope times that index.
    Weeks with no enrolments add nothing to either sum and need no rows.
    """
    if last_week.isoweekday() != 7:
        raise ValueError(
            f"A week starts on a Sunday, but {last_week} is a {last_week:%A}"
        )
    midpoint = (weeks_fitted - 1) / 2
    sum_of_squares = weeks_fitted * (weeks_fitted**2 - 1) / 12
    week = F.col("week_start")
    week_index = F.datediff(week, F.lit(last_week)) / 7 + midpoint
    n_observed = F.when(week <= last_week, F.col("n_new")).otherwise(0)
    n_in_fit_period = F.when(
        week > last_week - timedelta(weeks=weeks_fitted), n_observed
    ).otherwise(0)

    trends = weekly_counts.groupBy("center").agg(
        F.sum(n_observed).alias("enrolled"),
        (F.sum(n_in_fit_period) / weeks_fitted).alias("mean"),
        (F.sum(n_in_fit_period * week_index) / sum_of_squares).alias("slope"),
    )
    days_ahead = F.sequence(F.lit(7), F.lit(7 * weeks_ahead), F.lit(7))
    return (
        trends.withColumn("days", F.explode(days_ahead))
        .withColumn("week_start", F.date_add(F.lit(last_week), "days"))
        .withColumn(
            "forecast_new",
            F.greatest(F.col("mean") + F.col("slope") * week_index, F.lit(0.0)),
        )
        .withColumn(
            "forecast_total",
            F.col("enrolled") + F.sum("forecast_new").over(_weekly_window()),
        )
        .select("center", "week_start", "slope", "forecast_new", "forecast_total")
    )


def _weekly_window() -> WindowSpec:
    return Window.partitionBy("center").orderBy(F.asc_nulls_last("week_start"))
