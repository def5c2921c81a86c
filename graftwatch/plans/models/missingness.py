"""Models of missing values in mandatory fields."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.facts import form_section, is_missing, is_required
from graftwatch.model import ENROLMENT_KEY
from graftwatch.plans.completeness.rates import count_missing_by_form, roll_up_counts
from graftwatch.plans.models.logistic import RateModel, ModelTerms
from graftwatch.scratch import stage
from graftwatch.study import TRANSPLANT_COHORT, Study

_CENTER_KEY = ("center",)
_FIELD_KEY = ("form", "field_name")


def predict_missing_rates(
    facts: DataFrame, recent_from: date, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Count recent missing values per centre, organ and field, with the rate predicted from earlier deliveries."""
    flagged_facts = facts.withColumn("is_recent", F.col("export_date") >= recent_from)
    counts = stage(
        count_missing_by_form(
            flagged_facts, study, "is_recent", "center", "organ", "field_name"
        )
    )
    terms = ModelTerms([_CENTER_KEY, ("organ",), ("field_name",), _FIELD_KEY])
    model = RateModel.fit(
        counts.filter(~F.col("is_recent")), terms, "n_facts", "n_missing", penalty=2.0
    )
    return counts.filter("is_recent").select(
        "center",
        "organ",
        *_FIELD_KEY,
        "n_facts",
        "n_missing",
        model.rate().alias("expected_rate"),
    )


def estimate_center_effects(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Estimate each centre's odds ratio of a missing value relative to the average centre, adjusted for field mix."""
    counts = stage(count_missing_by_form(facts, study, "center", "field_name"))
    model = RateModel.fit(
        counts,
        ModelTerms([_CENTER_KEY, _FIELD_KEY]),
        "n_facts",
        "n_missing",
        prior_trials=1e-6,
    )
    # At the optimum the centre effects sum to zero. The loss is nearly flat when they all shift against the
    # intercept, so the optimizer converges slowly in that direction. Mean-centre them explicitly instead.
    centred = F.col("effect") - F.avg("effect").over(Window.partitionBy())
    per_center = roll_up_counts(counts, "center").withColumn(
        "effect", model.log_odds(ModelTerms([_CENTER_KEY]))
    )
    return per_center.select(
        "center", "n_facts", "n_missing", F.exp(centred).alias("odds_ratio")
    )


def cluster_by_completeness(
    facts: DataFrame, n_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster enrolments by their missing rates on the enrolment form, visit forms and all other forms.

    K-means runs on the distinct points, weighted by their enrolment counts, and the lowest-cost restart
    is kept. Enrolments that lack any of the three form sections are excluded.
    """
    section_filters = {
        f"{section}_share": form_section() == section
        for section in ("general", "visit", "other")
    }
    missing_rates = stage(
        facts.filter(is_required())
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *(
                F.avg(F.when(condition, is_missing().cast("int"))).alias(name)
                for name, condition in section_filters.items()
            )
        )
        .dropna(subset=list(section_filters))
    )
    points = stage(missing_rates.groupBy(*section_filters).count())
    if points.isEmpty():
        return missing_rates.withColumn("cluster_no", F.lit(0))

    features = array_to_vector(F.array(*section_filters)).alias("features")
    estimators = (
        KMeans(k=n_clusters, seed=seed, weightCol="count") for seed in range(restarts)
    )
    models = [
        estimator.fit(points.select(features, "count")) for estimator in estimators
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(section_filters, centroid.tolist())
            )
            for centroid in best_model.clusterCenters()
        )
    )
    return missing_rates.withColumn(
        "cluster_no",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )
