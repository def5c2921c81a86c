"""Infection rates and infection-free survival. Days are relative to the transplant date (day 0)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.dates import parse_form_date
from graftwatch.model import BY_DOCUMENT, ENROLMENT_KEY, STATUS_CREATED
from graftwatch.operators.joins import null_safe_join
from graftwatch.operators.rows import explode_literals
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.followup.visits import visit_gaps
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study

# Name suffix of the forms that report an infection, and the field that holds the onset date.
INFECTION_FORM_SUFFIX = "_complications"
ONSET_FIELD = "OnsetDate"

# Earlier transplant dates are placeholders.
MIN_PLAUSIBLE_DATE = date(2000, 1, 1)

PERIOD_STARTS = (0, 31, 181, 366)


def build_infection_observations(
    facts: DataFrame, cutoff: date, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Return each transplanted enrolment with its ``last_day`` of contact and ``infections`` as ``(form, day)``.

    Only the latest delivery of each document is used, so superseded or withdrawn infections are excluded. The
    set collected per enrolment is bounded by the number of calendar days, regardless of the number of facts.
    """
    onsets = facts.filter(
        (F.col("status") > STATUS_CREATED) & (F.col("field_name") == ONSET_FIELD)
    )
    reported = (
        with_form(onsets, study)
        .filter(F.col("form").isin(_infection_forms(study)))
        .select(
            *BY_DOCUMENT,
            "export_date",
            "form",
            parse_form_date(F.col("field_value")).alias("onset")
        )
        .distinct()
    )
    latest_deliveries = facts.groupBy(*BY_DOCUMENT).agg(
        F.max("export_date").alias("export_date")
    )
    current = null_safe_join(
        reported, latest_deliveries, [*BY_DOCUMENT, "export_date"], "semi"
    )
    per_enrolment = current.groupBy(*ENROLMENT_KEY).agg(
        F.collect_set(F.struct("form", "onset")).alias("onsets")
    )

    enrolments = visit_gaps(build_timelines(events(facts)), cutoff).filter(
        F.col("tx_date") >= MIN_PLAUSIBLE_DATE
    )
    followup_onsets = F.filter(
        "onsets", lambda x: x["onset"].between(F.col("tx_date"), F.col("last_contact"))
    )
    infections = F.transform(
        followup_onsets,
        lambda x: F.struct(
            x["form"].alias("form"), F.datediff(x["onset"], "tx_date").alias("day")
        ),
    )
    return null_safe_join(enrolments, per_enrolment, ENROLMENT_KEY, "left").select(
        *ENROLMENT_KEY,
        F.datediff("last_contact", "tx_date").alias("last_day"),
        infections.alias("infections")
    )


def compute_incidence(
    observations: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Compute infections per 1,000 patient-days by centre, organ, form and period (starting on ``first_day``)."""
    period_ends = [*(start - 1 for start in PERIOD_STARTS[1:]), None]
    periods = [
        F.struct(
            F.lit(start).alias("first_day"),
            F.least(F.lit(end), "last_day").alias("until"),
        )
        for start, end in zip(PERIOD_STARTS, period_ends)
    ]
    start_day = F.col("first_day")
    end_day = F.col("until")
    period_infections = F.filter(
        "infections",
        lambda x: (x["form"] == F.col("form")) & x["day"].between(start_day, end_day),
    )
    return (
        observations.select("*", F.inline(F.array(*periods)))
        .filter(start_day <= end_day)
        .withColumn("form", explode_literals(_infection_forms(study)))
        .groupBy("center", "organ", "form", start_day)
        .agg(
            F.count("*").alias("n_enrolments"),
            F.sum(end_day - start_day + 1).alias("patient_days"),
            F.sum(F.zeroifnull(F.array_size(period_infections))).alias("n_infections"),
        )
        .withColumn("rate", 1000 * F.col("n_infections") / F.col("patient_days"))
    )


def compute_infection_free_survival(observations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for time to first infection per organ, with Greenwood's standard error.

    Enrolments are aggregated by day first, so each window partition has at most one row per day.
    """
    first_infection = F.array_min("infections.day")
    daily_counts = observations.groupBy(
        "organ", F.coalesce(first_infection, "last_day").alias("day_no")
    ).agg(
        F.count(first_infection).alias("n_events"),
        F.count_if(first_infection.isNull()).alias("n_censored"),
    )
    organ_window = Window.partitionBy("organ")
    cumulative_window = organ_window.orderBy("day_no")
    n_events = F.col("n_events")
    at_risk = F.col("n_at_risk").cast("double")
    survival = F.product(1 - n_events / at_risk).over(cumulative_window)
    variance = F.sum(F.try_divide(n_events, at_risk * (at_risk - n_events))).over(
        cumulative_window
    )
    risk_set_size = F.sum(n_events + F.col("n_censored")).over(
        organ_window.orderBy(F.desc("day_no"))
    )
    return daily_counts.withColumn("n_at_risk", risk_set_size).select(
        "organ",
        "day_no",
        "n_at_risk",
        "n_events",
        "n_censored",
        survival.alias("survival"),
        F.when(n_events < at_risk, survival * F.sqrt(variance)).alias("std_error"),
    )


def _infection_forms(study: Study) -> list[str]:
    return [
        form for form in study.clinical_forms if form.endswith(INFECTION_FORM_SUFFIX)
    ]
