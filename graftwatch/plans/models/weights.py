"""Baseline weight imputation from height, sex and year of birth."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.model import ENROLMENT_KEY
from graftwatch.plans.quality.enrolment_forms import (
    PLAUSIBLE_RANGES,
    extract_baseline_values,
)
from graftwatch.scratch import stage

TYPICAL_WEIGHT = 75.0
N_FOLDS = 10
RIDGE_PENALTY = 0.5


def get_baseline_values(facts: DataFrame) -> DataFrame:
    """Return one row per enrolment with the maximum plausible value of each baseline field."""
    max_values = [
        F.max(name).alias(name) for name in ("weight", "height", "birth_year", "sex")
    ]
    return extract_baseline_values(facts).groupBy(*ENROLMENT_KEY).agg(*max_values)


def impute_weights(facts: DataFrame) -> DataFrame:
    """Return each enrolment's recorded weight and an out-of-fold prediction from a linear model.

    Enrolments are hashed into folds by their key, and each fold is predicted from the others. A single pass
    aggregates every fold's sums of products, from which all the models are solved.
    """
    fold = F.pmod(F.xxhash64(*ENROLMENT_KEY), F.lit(N_FOLDS)).cast("int")
    samples = stage(
        get_baseline_values(facts).select(
            *ENROLMENT_KEY,
            "weight",
            fold.alias("fold"),
            F.array(*_features()).alias("x")
        )
    )
    coefficients = F.get(
        F.array(*(F.lit(row) for row in _cross_fit(samples).tolist())), "fold"
    )
    estimate = TYPICAL_WEIGHT + sum(
        coefficients[i] * F.col("x")[i] for i in range(len(_features()))
    )
    min_weight, max_weight = (
        F.lit(float(bound)) for bound in PLAUSIBLE_RANGES["weight"]
    )
    predicted = F.least(F.greatest(estimate, min_weight), max_weight)
    return samples.select(*ENROLMENT_KEY, "weight", predicted.alias("predicted_weight"))


def _features() -> list[Column]:
    """Return the features, centred and scaled by constants. Extra sex terms act as a proxy for a missing height."""
    height = (F.col("height") - 170) / 10
    sex_indicators = [
        (F.col("sex") == code).cast("double") for code in PLAUSIBLE_RANGES["sex"]
    ]
    height_proxies = [
        F.when(height.isNull(), indicator) for indicator in sex_indicators
    ]
    terms = [
        F.lit(1.0),
        height,
        height * height / 4,
        (F.col("birth_year") - 1970) / 20,
        *sex_indicators,
        *height_proxies,
    ]
    return [F.coalesce(term, F.lit(0.0)) for term in terms]


def _cross_fit(samples: DataFrame) -> np.ndarray:
    """Return one row of ridge coefficients per fold, each fitted to the recorded weights of all the other folds."""
    n_features = len(_features())
    terms = [
        *(F.col("x")[i] for i in range(n_features)),
        F.col("weight") - TYPICAL_WEIGHT,
    ]
    index_pairs = list(combinations_with_replacement(range(n_features + 1), 2))
    products = F.array(*(F.sum(terms[i] * terms[j]) for i, j in index_pairs))

    moments = np.zeros((N_FOLDS, n_features + 1, n_features + 1))
    rows, columns = zip(*index_pairs)
    for fold, sums in (
        samples.filter(F.col("weight").isNotNull())
        .groupBy("fold")
        .agg(products)
        .collect()
    ):
        moments[fold, rows, columns] = moments[fold, columns, rows] = sums

    training_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(N_FOLDS)
    ]
    return np.array(
        [
            np.linalg.solve(
                m[:n_features, :n_features] + RIDGE_PENALTY * np.eye(n_features),
                m[:n_features, n_features],
            )
            for m in training_moments
        ]
    )
