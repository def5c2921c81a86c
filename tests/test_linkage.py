"""Test record linkage against brute-force pairwise scoring. All patients are synthetic."""

import random
from itertools import permutations, product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from graftwatch.plans.models import linkage
from tests.support import assert_rows, make_df, stage_metrics, collect_tuples

# Fixed match weights, chosen to sum without floating-point rounding error.
MATCH_WEIGHTS = {
    "tx_date": [11.0, 9.5, 8.75, 8.25, 8.0, 7.5],
    "born": [6.0],
    "distance": [8.0],
    "height": [5.0, 3.5, 2.75, 2.25],
    "weight": [5.5, 4.0, 3.25, 2.75],
    "sex": [1.0],
}
SCHEMA = "patient_id string, " + ", ".join(f"{name} int" for name in MATCH_WEIGHTS)


@pytest.fixture(autouse=True)
def fixed_rarities(monkeypatch):
    monkeypatch.setattr(
        linkage, "_bits_of_agreement", lambda profiles, tolerances: MATCH_WEIGHTS
    )


def run_linkage(spark, profiles, **options):
    return linkage.link_patients(
        make_df(
            spark,
            SCHEMA,
            [(patient_id, *values) for patient_id, values in profiles.items()],
        ),
        **options,
    )


def reference_linkage(profiles, merge_bits=linkage.MERGE_BITS):
    """Return two dicts keyed by patient ID: the resolved person ID and the best candidate's (score, ID)."""
    person_ids, candidates = {patient_id: patient_id for patient_id in profiles}, {
        patient_id: [] for patient_id in profiles
    }
    for left_id, right_id in permutations(profiles, 2):
        weights = [
            (
                weights_by_diff[abs(a - b)]
                if abs(a - b) < len(weights_by_diff)
                else -linkage.CONFLICT_BITS
            )
            for a, b, weights_by_diff in zip(
                profiles[left_id], profiles[right_id], MATCH_WEIGHTS.values()
            )
            if None not in (a, b)
        ]
        weights.append(
            linkage.ID_DIGITS_BITS * (left_id.lstrip("0") == right_id.lstrip("0"))
        )
        if sum(weight for weight in weights if weight > 0) >= min(
            merge_bits, linkage.MIN_KEY_BITS
        ):
            candidates[left_id].append((sum(weights), right_id))
        if sum(weights) >= merge_bits and person_ids[left_id] != person_ids[right_id]:
            min_label, max_label = sorted([person_ids[left_id], person_ids[right_id]])
            person_ids = {
                patient_id: min_label if label == max_label else label
                for patient_id, label in person_ids.items()
            }
    return person_ids, {
        patient_id: max(matches, default=(None, None))
        for patient_id, matches in candidates.items()
    }


def test_links_duplicate_patients_with_missing_attributes(spark):
    profiles = {f"a{n}": [20 * n, n, n, 150 + n, 50 + n, n % 2] for n in range(40)}
    for n in range(40):
        profiles[f"b{n}"] = [20 * n + n % 9 - 4, n, n, None, None, n % 2 or None]
    person_ids, _ = reference_linkage(profiles)
    assert len(set(person_ids.values())) == 40
    assert (
        dict(collect_tuples(run_linkage(spark, profiles), "patient_id", "person_id"))
        == person_ids
    )


def make_skewed_cohort():
    """Build a cohort in which duplicate and unrelated patients share the same default values.

    Also includes exact copies, zero-padded IDs and random near matches.
    """
    rng = random.Random(1)
    profiles = {
        f"{prefix}{n}": [0, 0, n, 10 * n, 10 * n, 0]
        for prefix in "ab"
        for n in range(20)
    }
    for n in range(60):
        profiles[f"c{n}"] = [100, 1, 500, 10 * n, None, 0]
        profiles[f"d{n}"] = [100, 1, 500, 1000 + 10 * n, 10 * n, 1]
    for n in range(150):
        values = [
            200 + rng.randrange(25),
            *(rng.randrange(cardinality) for cardinality in (4, 5, 12, 12, 2)),
        ]
        profiles[str(n + 1)] = [
            value if rng.random() < 0.75 else None for value in values
        ]
    profiles |= {f"copy{n}": profiles[str(n % 10 + 1)] for n in range(30)}
    return profiles | {
        "0" * n + "999": [None, n // 2, None, None, None, None] for n in range(8)
    }


@pytest.mark.parametrize("merge_bits", [10.0, 22.0])
def test_finds_all_links_and_best_candidates_with_skewed_keys(
    spark, monkeypatch, merge_bits
):
    monkeypatch.setattr(linkage, "TILE_SIZE", 16)
    profiles = make_skewed_cohort()
    person_ids, best_candidates = reference_linkage(profiles, merge_bits)
    linked_df = run_linkage(spark, profiles, merge_bits=merge_bits)
    expected = [
        (patient_id, person_ids[patient_id], *best_candidates[patient_id])
        for patient_id in profiles
    ]
    assert_rows(
        linked_df.select("patient_id", "person_id", "evidence_bits", "matched_id"),
        expected,
    )


@pytest.mark.parametrize("name", ["sex", "weight"])
def test_agreement_weight_equals_match_weight_clamped_at_zero(spark, name):
    pairs_df = make_df(
        spark,
        "a double, b double",
        product([None, nan, inf, -1e300, 0.0, 0.5, 1.0, 3.0, 3.5], repeat=2),
    )
    args = F.col("a"), F.col("b"), MATCH_WEIGHTS[name]
    weights_df = pairs_df.select(
        linkage._agreement_weight(*args),
        F.greatest(linkage._match_weight(*args), F.lit(0.0)),
    )
    assert all(actual == expected for actual, expected in weights_df.collect())


def test_task_count_scales_with_profile_count(spark, monkeypatch):
    monkeypatch.setattr(linkage, "PROFILES_PER_TASK", 2)
    profiles_df = make_df(
        spark,
        SCHEMA,
        [
            (f"{prefix}{n}", 20 * n, n, n, None, None, 0)
            for prefix in "ab"
            for n in range(37)
        ],
    )
    with stage_metrics(spark) as stages:
        matches_df, _ = linkage._search_matches(
            profiles_df, MATCH_WEIGHTS, linkage.MIN_KEY_BITS
        )
    assert 37 in {stage.numTasks() for stage in stages}
    assert_rows(matches_df, [(f"b{n}", f"a{n}") for n in range(37)])
