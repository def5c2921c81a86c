"""Detect drift between new measurements and a centre's history, such as changed units or recording practices."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.text import parse_number
from graftwatch.model import DOCUMENT_KEY
from graftwatch.operators.joins import broadcast_if_small, null_safe_join
from graftwatch.operators.ranking import compute_exact_quantiles, compute_running_sums
from graftwatch.plans.quality.outliers import filter_numeric_facts
from graftwatch.scratch import stage
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study

_SERIES_KEY = ["center", "form", "field_name"]
_DELIVERY_KEY = ["center", "export_date", "form", "field_name"]


def compute_value_drift(
    new_facts: DataFrame,
    stored_facts: DataFrame,
    field_metadata: DataFrame,
    study: Study = TRANSPLANT_COHORT,
) -> DataFrame:
    """Compute both medians and the exact two-sample Kolmogorov-Smirnov statistic per delivery, form and numeric field.

    ``distance`` is the maximum difference between the two empirical CDFs, and ``score`` scales it by the sample
    sizes. Both are null when there is no stored history. Values are deduplicated within each document.
    """

    def compute_histogram_and_stats(
        facts: DataFrame, keys: list[str], suffix: str
    ) -> tuple[DataFrame, DataFrame]:
        numeric_facts = with_form(filter_numeric_facts(facts, field_metadata), study)
        measurements = numeric_facts.select(
            *dict.fromkeys([*DOCUMENT_KEY, *keys]),
            parse_number(F.col("field_value")).alias("x"),
        )
        histogram = stage(measurements.distinct().groupBy(*keys, "x").count())
        medians = compute_exact_quantiles(
            histogram, keys, "x", "count", {f"median_{suffix}": Fraction(1, 2)}
        )
        return histogram, null_safe_join(
            histogram.groupBy(*keys).agg(F.sum("count").alias(f"n_{suffix}")),
            medians,
            keys,
        )

    new_counts, new_stats = compute_histogram_and_stats(new_facts, _DELIVERY_KEY, "new")
    stored_counts, stored_stats = compute_histogram_and_stats(
        stored_facts, _SERIES_KEY, "stored"
    )
    stats = stage(null_safe_join(new_stats, stored_stats, _SERIES_KEY, "left"))

    # Multiplying by both sample sizes turns the CDF difference into a running sum of integers.
    n_new = F.col("n_new")
    n_stored = F.col("n_stored")
    count = F.col("count").cast("decimal(19)")
    stats_with_history = broadcast_if_small(stats.filter(n_stored.isNotNull()))
    increments = null_safe_join(new_counts, stats_with_history, _DELIVERY_KEY).select(
        *_DELIVERY_KEY, "x", (count * n_stored).alias("step")
    )
    decrements = null_safe_join(stored_counts, stats_with_history, _SERIES_KEY).select(
        *_DELIVERY_KEY, "x", -count * n_new
    )
    steps = (
        increments.union(decrements)
        .groupBy(*_DELIVERY_KEY, "x")
        .agg(F.sum("step").alias("step"))
    )
    max_cdf_diffs = (
        compute_running_sums(steps, _DELIVERY_KEY, "x", "step")
        .groupBy(*_DELIVERY_KEY)
        .agg(F.max(F.abs("step")).alias("gap"))
    )

    n_pairs = n_new.cast("double") * n_stored
    ks_distance = F.col("gap").cast("double") / n_pairs
    return null_safe_join(stats, max_cdf_diffs, _DELIVERY_KEY, "left").select(
        *_DELIVERY_KEY,
        n_new,
        F.zeroifnull(n_stored).alias("n_stored"),
        "median_new",
        "median_stored",
        ks_distance.alias("distance"),
        (ks_distance * F.sqrt(n_pairs / (n_new + n_stored))).alias("score"),
    )
