"""Model tests that evaluate on held-out data or compare against a reference implementation."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from graftwatch.definitions import load_sql_definition
from graftwatch.plans.models import logistic, queries
from graftwatch.plans.models.linkage import (
    ANY,
    EQUAL,
    NEAR,
    enumerate_blocking_patterns,
    link_patients,
    build_linkage_profiles,
)
from graftwatch.plans.models.logistic import RateModel, ModelTerms
from graftwatch.plans.models.weights import impute_weights
from graftwatch.sources.store import TableSet
from graftwatch.sources.tables import read_facts
from tests.support import make_fact, facts, make_df, run_sql, collect_tuples


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2 + 0.5


def test_missed_visit_risk_auc_and_calibration(spark, cohort_dir):
    scored_df = queries.missed_visit_risk(spark, cohort_dir).select(
        "earlier_missed", "missed", "risk"
    )
    earlier_missed, missed, risk = np.array(collect_tuples(scored_df.dropna())).T
    assert len(missed) >= 100
    assert (
        area_under_curve(risk, missed)
        >= area_under_curve(earlier_missed, missed) - 0.05
    )
    assert risk.mean() == pytest.approx(missed.mean(), abs=0.15)


def test_expected_missing_rates_beat_baseline_log_loss(spark, rough_dir):
    predictions_df = queries.expected_missing_rates(spark, rough_dir)
    n, missing, rate = np.array(
        collect_tuples(predictions_df, "n_facts", "n_missing", "expected_rate")
    ).T
    sql = f"SELECT avg(missing::INT) FROM ({load_sql_definition('required_facts')}) WHERE export_date < '2023-07-01'"
    ((baseline_rate,),) = run_sql(sql, rough_dir)[1]

    def log_loss(prob) -> float:
        return -np.sum(missing * np.log(prob) + (n - missing) * np.log(1 - prob))

    assert log_loss(rate) <= 0.98 * log_loss(baseline_rate)


def test_center_effects_match_newtons_method(spark, rough_dir):
    sql = f"""SELECT center, (form, field_name), count(*), count(*) FILTER (missing)
        FROM ({load_sql_definition("required_facts")}) GROUP BY ALL"""
    centers, fields, n, missing = zip(*run_sql(sql, rough_dir)[1])
    levels = [*set(centers), *set(fields)]
    design = np.array(
        [[level in cell for level in levels] + [True] for cell in zip(centers, fields)],
        dtype=float,
    )
    ridge, effects = np.diag([1.0] * len(levels) + [0.0]), np.zeros(len(levels) + 1)
    for _ in range(30):
        prob = 1 / (1 + np.exp(-design @ effects))
        hessian = design.T * (n * prob * (1 - prob)) @ design + ridge
        effects -= np.linalg.solve(
            hessian, design.T @ (n * prob - missing) + ridge @ effects
        )

    actual = dict(
        collect_tuples(
            queries.adjusted_center_effects(spark, rough_dir), "center", "odds_ratio"
        )
    )
    assert actual == pytest.approx(
        {center: np.exp(effects[levels.index(center)]) for center in centers}, rel=0.005
    )


@pytest.mark.parametrize("counts", [[], [("a", 5, 0)], [(None, 5, 5)]])
def test_saved_rate_model_handles_degenerate_training_data(spark, tmp_path, counts):
    store = TableSet(spark, str(tmp_path))
    RateModel.fit(
        make_df(spark, "x string, n int, hits int", counts),
        ModelTerms([["x"]]),
        "n",
        "hits",
    ).save(store)
    rates_df = make_df(spark, "x string", [("a",), (None,), ("unseen",)]).select(
        RateModel.load(store).rate()
    )
    assert all(0 < rate < 1 for (rate,) in collect_tuples(rates_df))


def test_clusters_explain_variance(spark, cohort_dir):
    data = np.array(
        collect_tuples(
            queries.completeness_clusters(spark, cohort_dir).drop(
                "patient_id", "center", "organ"
            )
        )
    )
    points, clusters = data[:, :3], data[:, 3]

    def sum_of_squares(group: np.ndarray) -> float:
        return np.sum((group - group.mean(axis=0)) ** 2)

    assert set(clusters) <= {0, 1, 2, 3}
    assert sum(
        sum_of_squares(points[clusters == label]) for label in set(clusters)
    ) <= 0.55 * sum_of_squares(points)


def test_predicted_weights_beat_median_baseline(spark, rough_dir):
    imputed_df = queries.weight_imputation(spark, rough_dir)
    weight, predicted = np.array(
        collect_tuples(imputed_df, "weight", "predicted_weight"), dtype=float
    ).T
    assert np.all((predicted >= 20) & (predicted <= 250))
    assert np.nanmean(np.abs(weight - predicted)) <= 0.85 * np.nanmean(
        np.abs(weight - np.nanmedian(weight))
    )


def test_weight_imputation_has_no_target_leakage(spark):
    other_rows = [
        make_fact(patient_id=str(i), field_value=str(50 + i)) for i in range(40)
    ]
    low_weight_preds, high_weight_preds = (
        dict(
            collect_tuples(
                impute_weights(
                    facts(spark, *other_rows, make_fact(field_value=weight))
                ),
                "patient_id",
                "predicted_weight",
            )
        )
        for weight in ("30", "240,5")
    )
    assert low_weight_preds["P1"] == pytest.approx(high_weight_preds["P1"], abs=1e-9)
    assert low_weight_preds != high_weight_preds


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(
        logistic,
        "LogisticRegression",
        lambda **kwargs: LogisticRegression(**kwargs | {"maxIter": 0}),
    )
    counts_df = make_df(
        spark, "x string, n int, hits int", [("a", 100, 10), ("b", 100, 90)]
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        RateModel.fit(counts_df, ModelTerms([["x"]]), "n", "hits")


def test_blocking_patterns_are_minimal_for_threshold():
    bits = [[5.0], [6.0, 4.0, 3.0], [3.0]]
    assert enumerate_blocking_patterns(bits, 9) == [
        (ANY, EQUAL, EQUAL),
        (EQUAL, NEAR, ANY),
    ]
    assert enumerate_blocking_patterns(bits, 0) == [(ANY, ANY, ANY)]
    assert enumerate_blocking_patterns(bits, 15) == []


def test_linkage_finds_near_duplicates_among_many_unrelated_patients(spark, cohort_dir):
    empty_persons_df = make_df(
        spark,
        "patient_id string, postal_area string, sex string, birth_year string",
        [],
    )
    originals = build_linkage_profiles(
        read_facts(spark, cohort_dir), empty_persons_df
    ).toPandas()
    rng = np.random.default_rng(1)
    # Generate near-duplicates of real profiles, plus unrelated profiles that sample each column independently.
    duplicates = originals.dropna(subset="tx_date").sample(200, random_state=1)
    duplicates["patient_id"] = "twin of " + duplicates["patient_id"]
    duplicates["tx_date"] = [
        day + timedelta(int(rng.choice([-3, -2, -1, 1, 2, 3])))
        for day in duplicates["tx_date"]
    ]
    duplicates[["weight", "height"]] += rng.choice(
        [(2, 0), (-2, 0), (0, 2), (0, -2), (1, 0), (0, -1)], 200
    )
    unrelated = pd.DataFrame(
        {
            column: rng.choice(originals[column], 100 * len(originals))
            for column in originals.columns
        }
    )
    unrelated["patient_id"] = [f"-{i}" for i in range(len(unrelated))]

    small_df, large_df = (
        spark.createDataFrame(
            pa.Table.from_pandas(pd.concat(frames), preserve_index=False)
        )
        for frames in ([originals, duplicates], [originals, duplicates, unrelated])
    )

    def recall_and_precision(linked_df) -> tuple[float, float]:
        person_ids = dict(
            collect_tuples(linked_df.where("n_ids > 1"), "patient_id", "person_id")
        )
        matched = [
            person_ids.get(dup_id, dup_id)
            == person_ids.get(dup_id.removeprefix("twin of "))
            for dup_id in duplicates["patient_id"]
        ]
        return np.mean(matched), sum(matched) / (
            len(person_ids) - len(set(person_ids.values()))
        )

    recall, precision = recall_and_precision(link_patients(small_df))
    assert recall >= 0.9 and precision >= 0.95
    assert (
        recall_and_precision(link_patients(large_df, rarity_from=small_df))[0] >= recall
    )
    # The unrelated profiles reuse values from the cohort, which slightly lowers the estimated rarity of those values.
    assert recall_and_precision(link_patients(large_df))[0] >= 0.9


def test_linkage_finds_injected_duplicates_without_false_positives(spark):
    # Synthetic patients. The first 50 are duplicated under a new ID, with one attribute nulled or changed.
    rng = random.Random(1)

    def make_profile() -> list:
        tx_date = date(2019, 1, 1) + timedelta(rng.randrange(2000))
        return [
            tx_date,
            *(rng.randrange(cardinality) for cardinality in (2, 60, 1000, 40, 60, 300)),
        ]

    profiles = {f"a{i}": make_profile() for i in range(3000)}
    for i in range(50):
        duplicate = profiles[f"b{i}"] = list(profiles[f"a{i}"])
        attribute_index = rng.randrange(len(duplicate))
        duplicate[attribute_index] = rng.choice([None, make_profile()[attribute_index]])
    profiles |= {f"blank{i}": [None, 1, 30, None, None, None, None] for i in range(100)}
    schema = "patient_id string, tx_date date, sex int, born int, area int, height int, weight int, distance int"

    linked_df = link_patients(
        make_df(
            spark,
            schema,
            [(patient_id, *values) for patient_id, values in profiles.items()],
        )
    )
    assert linked_df.count() == len(profiles)
    actual = collect_tuples(
        linked_df.where("patient_id <> person_id"),
        "patient_id",
        "person_id",
        "matched_id",
        "n_ids",
    )
    assert set(actual) == {(f"b{i}", f"a{i}", f"a{i}", 2) for i in range(50)}


def test_linkage_matches_zero_padded_patient_ids(spark, cohort_dir):
    links = collect_tuples(
        queries.duplicate_patient_linkage(spark, cohort_dir).where("n_ids > 1"),
        "patient_id",
        "person_id",
    )
    assert links
    assert all(int(patient_id) == int(person_id) for patient_id, person_id in links)
