from collections import Counter
from itertools import count, groupby, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from graftwatch.llm import queries
from graftwatch.llm.repetition import (
    RepetitionLimits,
    evaluate_repetition,
    build_suffix_array,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words
from tests.support import assert_rows, collect_tuples


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(find_repeated_ngram_positions(words, 5)),
    )


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_and_lcp_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffix_array)
    ]


def test_metrics_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + seed, random_text(seed, 3 * seed, "aé", 1 + seed % 2))
            for seed in range(30)
        ),
    ]
    for (_, text, *_), row in zip(
        rows, evaluate_repetition(documents(spark, rows)).collect(), strict=True
    ):
        words = split_words(text)
        repeated_positions = sorted(find_repeated_ngram_positions(words, 5))
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(repeated_positions), lambda pair: pair[1] - pair[0]
            )
        ]
        longest_repeat = (
            next(n for n in count(5) if not find_repeated_ngram_positions(words, n)) - 1
        )
        assert row[1:6] == reference_counts(text)
        assert row.spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.repeat_chars == sum(len(words[pos]) for pos in repeated_positions)
        assert row.longest_repeat == (longest_repeat if repeated_positions else 0)


def test_limits_are_enforced_and_inclusive(spark):
    def make_text(repeat_len, n_words):
        unique_words = [f"{i:04}" for i in range(n_words - repeat_len)]
        return " ".join(unique_words + unique_words[:repeat_len])

    rows = [
        (1, make_text(5, 50)),
        (2, make_text(5, 49)),
        (3, make_text(8, 500)),
        (4, make_text(9, 500)),
        (5, "ha " * 200_000),
        (6, None),
    ]
    result_df = evaluate_repetition(documents(spark, rows), RepetitionLimits(5, 0.2, 8))
    expected = [
        (True, 5),
        (False, 5),
        (True, 8),
        (False, 9),
        (False, 199_999),
        (True, 0),
    ]
    assert collect_tuples(result_df, "within_limits", "longest_repeat") == expected


def test_query_matches_reference_counts_and_keeps_most_valid_documents(
    spark, corpus_dir, corpus_rows
):
    results = queries.repetition_verdicts(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        doc_id: reference_counts(row["text"]) for doc_id, row in corpus_rows.items()
    }
    assert not any(row.kept and row.base_failed for row in results)
    assert sum(row.kept for row in results) > 0.97 * sum(
        not row.base_failed for row in results
    )


def test_empty_table(no_docs):
    assert_rows(evaluate_repetition(no_docs), [])
