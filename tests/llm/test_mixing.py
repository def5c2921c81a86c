import random
from collections import Counter, defaultdict

import pytest

from graftwatch.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_rows, make_df, collect_tuples


def reference_targets(sizes, budget=1.0):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped
        }


def assert_matches_sorted_selection(rows, budget):
    """Assert that the selection matches repeated passes over each source, sorted by sampling key (``lot``)."""
    word_counts = defaultdict(Counter)
    for row in rows:
        word_counts[row.source][row.lot] += row.size
    targets = reference_targets(
        {source: counts.total() for source, counts in word_counts.items()}, budget
    )
    copies = Counter()
    for source, counts in word_counts.items():
        remaining_words = targets[source]
        for sampling_key, n_words in sorted(counts.items()) * 3:
            copies[source, sampling_key] += 2 * remaining_words >= n_words
            remaining_words -= n_words
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(row.copies == copies[row.source, row.lot] for row in rows if row.size)


def test_threshold_samples_match_sorted_selection_and_nest_across_budgets(
    spark, no_broadcast
):
    rng = random.Random(9)
    sources = rng.choices(
        ["a", "b", "é", "Z", None, "tiny", "😀", "\uffff"],
        [9, 900, 50, 2, 80, 1, 7, 30],
        k=20_000,
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 9), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    sizes = mixing.compute_document_sizes(docs)
    budgets = (0.3, 1.0, 5.0)
    assert_rows(
        sizes.select("size"),
        [(len(split_words(row[1])),) for row in [*rows, *EDGE_CASE_ROWS]],
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), budgets
    )
    for budget in budgets:
        assert_matches_sorted_selection(
            mixing.with_copy_counts(sizes, plan, budget).collect(), budget
        )

    small_mix, large_mix = (
        mixing.apply_mix(docs, plan, budget) for budget in budgets[:2]
    )
    assert (
        small_mix.columns == docs.columns and small_mix.exceptAll(large_mix).isEmpty()
    )
    copy_counts = mixing.with_copy_counts(sizes, plan).collect()
    assert_rows(
        large_mix.select("doc_id"),
        [(row.doc_id,) for row in copy_counts for _ in range(row.copies)],
    )


def test_excludes_sources_without_positive_weight(spark):
    docs = documents(
        spark, [(doc_id, "w w", None, source) for doc_id, source in enumerate("abcd")]
    )
    weights = make_df(
        spark, "source string, weight int", [("a", 1), ("b", None), ("c", -1)]
    )
    mixed = mixing.apply_mix(
        docs, mixing.plan_mix(mixing.compute_document_sizes(docs), weights)
    )
    assert collect_tuples(mixed, "source") == [("a",)] * 3


def test_query_meets_source_targets_within_tolerance(spark, corpus_dir, corpus_rows):
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in corpus_rows.items()
    }
    for source, target in reference_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_handles_empty_input(no_docs):
    assert_rows(
        mixing.apply_mix(
            no_docs, queries.build_mix_plan(mixing.compute_document_sizes(no_docs))
        ),
        [],
    )
