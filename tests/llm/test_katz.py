import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis.extra.numpy import array_shapes, arrays

from graftwatch.llm import katz, queries
from graftwatch.llm.backoff import ShardLookup, compute_good_turing_discounts
from graftwatch.llm.shards import MIN_DICT_ENCODED_ROWS, pack_block, unpack_block
from graftwatch.llm.vocabulary import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_rows, stage_metrics, collect_tuples


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.n_with = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.estimates = {}

    def grams(self, text):
        tokens = [" "] * (self.order - 1) + split_words(text, lower=True) + [""]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def discounted(self, context_length, count):
        if count > 5:
            return count
        n = [self.n_with[context_length, r] for r in range(7)]
        if n[1] > 6 * n[6]:
            discount_ratio = (
                (count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]
            ) / (1 - 6 * n[6] / n[1])
            if 0 < discount_ratio < 1:
                return count * discount_ratio
        return count - 0.5

    def shorter(self, context, word):
        return (
            self.probability(context[1:], word)
            if context
            else float(word not in self.followers[()])
        )

    def probability(self, context, word):
        if context not in self.estimates:
            counts = self.followers.get(context, {})
            total = sum(counts.values()) + all(count > 5 for count in counts.values())
            probs = {
                w: self.discounted(len(context), count) / total
                for w, count in counts.items()
            }
            self.estimates[context] = probs, (1 - sum(probs.values())) / (
                1 - sum(self.shorter(context, w) for w in probs)
            )
        probs, backoff_weight = self.estimates[context]
        return probs.get(word) or backoff_weight * self.shorter(context, word)

    def row(self, text):
        counts = self.followers[()]
        ngrams = list(self.grams(text))
        base_score = sum(math.log10(counts[ngram[-1]] + 0.1) for ngram in ngrams)
        base_score -= len(ngrams) * math.log10(counts.total() + 0.1 * (len(counts) + 1))
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            base_score,
            score,
        )


def make_skewed_text(seed):
    """Generate text with long-tailed word frequencies and one hot bigram that makes up a third of the tokens."""
    rng = random.Random(seed)
    return " ".join(
        "Of the" if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.4))}"
        for _ in range(60)
    )


TRAINING_ROWS = [(doc_id, make_skewed_text(doc_id)) for doc_id in range(100, 250)]


@pytest.fixture(scope="module")
def trigram_model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models") / "trigrams")
    katz.train_model(
        documents(spark, TRAINING_ROWS).repartition(3),
        order=3,
        folder=model_dir,
        lexicon_size=50,
    )
    return katz.load_model(spark, model_dir)


def test_saved_model_matches_reference_on_edge_case_rows(
    spark, trigram_model, no_broadcast
):
    rows = [
        *TRAINING_ROWS[:20],
        *((doc_id, make_skewed_text(doc_id)) for doc_id in range(20, 50)),
        *EDGE_CASE_ROWS,
    ]
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    expected = [(row[0], *reference.row(row[1])) for row in rows]
    actual = collect_tuples(katz.score_documents(documents(spark, rows), trigram_model))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str)
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_every_stored_context_is_normalised(trigram_model):
    lower_order_lookup = None
    for order in trigram_model.orders:
        shard_rows = order.shards.collect()
        ngram_blocks, context_blocks = (
            [unpack_block(row.block) for row in shard_rows if row.kind == kind]
            for kind in (0, 1)
        )
        assert order.head.grams.size and len(ngram_blocks) > 1
        lookup = ShardLookup(order.head, ngram_blocks, context_blocks)
        ngrams = np.hstack([order.head.grams, *ngram_blocks])[:-1]
        contexts, context_idx = np.unique(
            np.vstack([np.zeros_like(ngrams[0]), ngrams[:-1]]),
            axis=1,
            return_inverse=True,
        )
        unseen_mass = (
            1 - np.bincount(context_idx, lower_order_lookup.probability(ngrams[1:]))
            if lower_order_lookup
            else 1
        )
        totals = (
            np.bincount(context_idx, lookup.probability(ngrams))
            + lookup.backoff_weight(contexts[1:]) * unseen_mass
        )
        assert totals == pytest.approx(1, abs=1e-12)
        lower_order_lookup = lookup


def test_batching_reduces_peak_shuffle_size_without_changing_scores(spark, monkeypatch):
    rows = [
        (doc_id, " ".join(make_skewed_text(10 * doc_id + part) for part in range(10)))
        for doc_id in range(100)
    ]
    docs = documents(spark, rows).coalesce(1)
    reference = ReferenceKatzModel([text for _, text in rows[10:]], 3)
    peak_shuffle_bytes = []
    for n_tokens in (katz.MIN_TOKENS_PER_WAVE, 1000):
        monkeypatch.setattr(katz, "MIN_TOKENS_PER_WAVE", n_tokens)
        with stage_metrics(spark) as stages:
            model = katz.train_model(
                docs.filter("doc_id >= 10"), order=3, lexicon_size=50
            )
            scored = sorted(collect_tuples(katz.score_documents(docs, model)))
        assert scored == [
            pytest.approx((doc_id, *reference.row(text)), rel=1e-9)
            for doc_id, text in rows
        ]
        peak_shuffle_bytes.append(max(stage.shuffleWriteBytes() for stage in stages))
    assert peak_shuffle_bytes[1] < peak_shuffle_bytes[0] / 2


def test_training_writes_tables_only_once(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(1000)}" for _ in range(1000)))
        for doc_id in range(100)
    ]
    with stage_metrics(spark) as stages:
        katz.train_model(
            documents(spark, rows).coalesce(1), order=3, folder=str(tmp_path)
        )
    model_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert sum(stage.outputBytes() for stage in stages) < 1.5 * model_bytes


def test_words_differing_by_one_byte_or_length_are_counted_separately(spark):
    # Synthetic words of varying length, each with one edge-case character, joined by each kind of ASCII whitespace.
    words = [
        "x" * n_before + char + "x" * n_after
        for n_before in range(40)
        for n_after in range(10)
        for char in "aA\0\x08\x0e!éÉ"
    ]
    rows = [
        (doc_id, separator.join(words[doc_id:] * 5))
        for doc_id, separator in enumerate(" \t\n\v\f\r")
    ]
    rows += [(6, None), (7, " \n"), (8, " a  b ")]
    expected = Counter(
        token for _, text in rows for token in [*split_words(text, lower=True), ""]
    )
    assert_rows(
        count_tokens(documents(spark, rows).coalesce(1)).select("count"),
        [(n,) for n in expected.values()],
    )


@pytest.mark.parametrize(("order", "lexicon_size"), [(1, 50), (2, 0), (4, 3)])
def test_scores_match_reference_with_duplicates_and_hot_tokens_outside_lexicon(
    spark, order, lexicon_size
):
    training_rows = [
        *TRAINING_ROWS,
        *((doc_id, "a b a b a b c") for doc_id in range(1000, 1600)),
    ]
    rows = [
        *((doc_id, make_skewed_text(doc_id) + " a b a c") for doc_id in range(20)),
        *training_rows[140:160],
    ]
    model = katz.train_model(
        documents(spark, training_rows).repartition(3), order, lexicon_size=lexicon_size
    )
    reference = ReferenceKatzModel([text for _, text in training_rows], order)
    scored = sorted(collect_tuples(katz.score_documents(documents(spark, rows), model)))
    assert scored == [
        pytest.approx((doc_id, *reference.row(text)), rel=1e-9) for doc_id, text in rows
    ]


def test_load_model_rejects_incompatible_format(spark, tmp_path):
    spark.sql("SELECT 3 AS order, 50 AS lexicon_size").write.parquet(
        str(tmp_path / "settings")
    )
    with pytest.raises(ValueError, match="Train it again"):
        katz.load_model(spark, str(tmp_path))


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 40, 500])
    assert count_of_counts @ compute_good_turing_discounts(
        count_of_counts
    ) == pytest.approx(1000)


def test_query_excludes_held_out_documents_from_training(
    spark, corpus_dir, corpus_rows
):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 10 == 0 for doc_id in corpus_rows}
    reference = ReferenceKatzModel(
        [row["text"] for doc_id, row in corpus_rows.items() if not held_out[doc_id]], 3
    )
    scored = queries.language_model_scores(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == held_out
    assert {row.train_tokens for row in scored} == {reference.followers[()].total()}
    for row in scored:
        expected = reference.row(corpus_rows[row.doc_id]["text"])
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected, rel=1e-9
        )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_handles_empty_input(spark, no_docs):
    model = katz.train_model(no_docs)
    assert_rows(katz.score_documents(no_docs, model), [])
    assert collect_tuples(
        katz.score_documents(documents(spark, [(1, "a b")]), model)
    ) == [pytest.approx((1, 3, 0, 0, 0))]


@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2, min_side=0)))
def test_block_packing_round_trips(columns):
    assert np.array_equal(unpack_block(pack_block(columns)), columns)


@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2)))
def test_large_block_packing_round_trips(columns):
    tiled = np.tile(columns, MIN_DICT_ENCODED_ROWS)
    for variant in (
        tiled,
        np.sort(tiled),
        tiled % 70_000,
        np.sort(tiled % (1 << 25))[:, ::-1],
        tiled.cumsum(axis=1),
    ):
        assert np.array_equal(unpack_block(pack_block(variant)), variant)


def test_repeated_probabilities_compress_well():
    rng = np.random.default_rng(1)
    columns = rng.choice(rng.random(1000), (1, 50_000)).view(np.int64)
    assert len(pack_block(columns)) < 2 * columns.size
