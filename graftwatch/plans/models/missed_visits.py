"""Predict the risk of missing the last scheduled milestone, early enough to remind the patient."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.dates import VisitWindow
from graftwatch.model import ENROLMENT_KEY
from graftwatch.plans.followup.timelines import on_time_flags
from graftwatch.plans.models.logistic import RateModel, ModelTerms
from graftwatch.study import STANDARD_SCHEDULE, Schedule

MODEL_TERMS = ModelTerms(
    factors=[("center",), ("organ",), ("lost_contact",)], counters=["earlier_missed"]
)

PENALTY = 20.0
"""L2 penalty, strong enough that a centre or organ with a few dozen patients cannot outweigh their own attendance."""


def build_attendance_features(
    timelines: DataFrame, cutoff: date, schedule: Schedule = STANDARD_SCHEDULE
) -> DataFrame:
    """Build the ``MODEL_TERMS`` features and the label for each transplanted enrolment.

    All features are known before the last visit window opens. The label ``missed`` is null until that window
    closes, and ``ready`` is true once all earlier windows have closed.
    """
    if len(schedule.months) < 2:
        raise ValueError(
            "Predicting the last milestone takes at least one earlier milestone"
        )
    *earlier_months, last_month = schedule.months
    previous_window, last_window = (
        VisitWindow(F.col("tx_date"), month, schedule.tolerance_days)
        for month in (earlier_months[-1], last_month)
    )
    missed = {
        month: (~on_time).cast("int")
        for month, on_time in on_time_flags(schedule).items()
    }
    has_recent_visit = F.exists(
        "visit_dates",
        lambda day: (day >= previous_window.start) & (day < last_window.start),
    )
    return timelines.filter(F.col("tx_date").isNotNull()).select(
        *ENROLMENT_KEY,
        "tx_date",
        sum(missed[month] for month in earlier_months).alias("earlier_missed"),
        (~has_recent_visit).alias("lost_contact"),
        previous_window.is_due(cutoff).alias("ready"),
        F.when(last_window.is_due(cutoff), missed[last_month]).alias("missed"),
    )


def train_risk_model(attendance: DataFrame) -> RateModel:
    """Fit the model to the enrolments with a known outcome."""
    counts = attendance.groupBy(*chain(*MODEL_TERMS.factors, MODEL_TERMS.counters)).agg(
        F.count("missed").alias("n_known"),
        F.count_if(F.col("missed") == 1).alias("n_missed"),
    )
    return RateModel.fit(counts, MODEL_TERMS, "n_known", "n_missed", penalty=PENALTY)


def score_risk(attendance: DataFrame, model: RateModel) -> DataFrame:
    """Predict the ``risk`` for each enrolment whose earlier visit windows have closed."""
    return attendance.filter("ready").select(
        *ENROLMENT_KEY, "earlier_missed", "missed", model.rate().alias("risk")
    )
