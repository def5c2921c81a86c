"""Models fitted to the archived facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.functions.facts import is_enrolment_form
from graftwatch.operators.rows import union_all
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.plans.ingest.persons import get_latest_attributes, person_attributes
from graftwatch.plans.models import missingness
from graftwatch.plans.models.linkage import (
    MERGE_BITS,
    link_patients,
    build_linkage_profiles,
)
from graftwatch.plans.models.logistic import RateModel
from graftwatch.plans.models.missed_visits import (
    build_attendance_features,
    score_risk,
    train_risk_model,
)
from graftwatch.plans.models.weights import impute_weights
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.store import get_result_set
from graftwatch.sources.tables import read_facts
from graftwatch.study import DATA_LOCK_DATE

RISK_TRAINING_END = date(2022, 7, 1)
"""The risk model is trained on the transplants before this date, and scores the rest."""

RECENT_DELIVERIES_FROM = date(2023, 7, 1)
"""Missing rates are fitted to the deliveries before this date, and compared with the rest."""


def missed_visit_risk(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    training_end: date = RISK_TRAINING_END,
    cutoff: date = DATA_LOCK_DATE,
) -> DataFrame:
    """Train and save a risk model for missing the twelve-month visit, and score recent patients with it."""
    attendance = stage(
        build_attendance_features(
            build_timelines(events(read_facts(spark, data_dir))), cutoff
        )
    )
    is_training = F.col("tx_date") < training_end
    table_set = get_result_set(spark, result_dir, "missed_visit_model")
    train_risk_model(attendance.filter(is_training)).save(table_set)
    return score_risk(attendance.filter(~is_training), RateModel.load(table_set))


def expected_missing_rates(
    spark: SparkSession, data_dir: str, recent_from: date = RECENT_DELIVERIES_FROM
) -> DataFrame:
    """Return the missing-value counts of recent deliveries with each field's expected missing rate."""
    return missingness.predict_missing_rates(read_facts(spark, data_dir), recent_from)


def adjusted_center_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completeness across centres, adjusted for their mix of forms and fields."""
    return missingness.estimate_center_effects(read_facts(spark, data_dir))


def completeness_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients by their missing rate in each form section."""
    return missingness.cluster_by_completeness(read_facts(spark, data_dir))


def weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline weight from other enrolment fields, to impute missing values and check recorded ones."""
    return impute_weights(read_facts(spark, data_dir))


def duplicate_patient_linkage(
    spark: SparkSession, data_dir: str, merge_bits: float = MERGE_BITS
) -> DataFrame:
    """Resolve every archived or newly delivered patient id to a person id."""
    landed = FormImport(LandedTables(spark, data_dir), parse_once=False)
    facts = union_all([read_facts(spark, data_dir), landed.facts(is_enrolment_form())])
    return link_patients(
        build_linkage_profiles(facts, get_latest_attributes(person_attributes(landed))),
        merge_bits,
    )
