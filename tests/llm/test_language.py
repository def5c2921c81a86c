from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from graftwatch.llm import queries
from graftwatch.llm.language import (
    Landmarks,
    TrainingConfig,
    predict_language,
    compute_ngram_spectrum,
    train_identifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows, collect_tuples

# Alphabets for three synthetic languages.
ALPHABETS = {"en": "abcdefgh", "xx": "abcxyz", "ελ": "αβγδ"}


def reference_kernel_matrix(left, right):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded) - length + 1)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(extract_ngrams, right)]
            for a in map(extract_ngrams, left)
        ]
    )


def test_kernels_count_shared_ngrams():
    texts = ["A", "abab", "Ab ÄÖ 😀", *(random_text(seed, 8) for seed in range(9))]
    config = TrainingConfig()
    spectra = [compute_ngram_spectrum(text.encode(), config) for text in texts]
    assert Landmarks(spectra[1:], config).kernels(spectra) == pytest.approx(
        reference_kernel_matrix(texts, texts[1:])
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = [
        (seed, random_text(seed, 6, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(4)
    ]
    model = train_identifier(
        documents(spark, rows), replace(TrainingConfig(), ridge=0.5)
    )
    train_texts = [text for _, text, _ in rows]
    test_texts = [random_text(9, 6, alphabet) for alphabet in ALPHABETS.values()]
    one_hot_labels = np.array(
        [[lang == label for label in model.languages] for *_, lang in rows]
    )
    dual_coefs = np.linalg.solve(
        reference_kernel_matrix(train_texts, train_texts)
        + 0.5 * np.eye(len(train_texts)),
        one_hot_labels,
    )
    responses = model.responses(pa.array([text.encode() for text in test_texts]))
    assert responses == pytest.approx(
        reference_kernel_matrix(test_texts, train_texts) @ dual_coefs, abs=1e-5
    )


def test_handles_edge_case_rows_and_rare_language(spark):
    rows = [(seed, random_text(seed, 30), "en") for seed in range(300)] + [
        (0, random_text(0, 30, "αβγδ"), "ελ"),
        (0, "12", "no"),
    ]
    config = replace(TrainingConfig(), examples_per_language=20, n_landmarks=12)
    model = train_identifier(documents(spark, [*rows, *EDGE_CASE_ROWS]), config)
    assert model.languages == ["de", "en", "ελ"]
    test_docs = documents(
        spark, [*EDGE_CASE_ROWS, (8, "12 + 3 😀"), (9, random_text(1, 30, "αβγδ"))]
    )
    predictions = [
        row[0] for row in test_docs.select(predict_language(model)).collect()
    ]
    assert [row.lang for row in predictions[4:]] == ["de", *["en"] * 6, "und", "ελ"]
    assert predictions[:3] == [("und", 0.0)] * 3 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_handles_empty_input(odd_docs, no_docs):
    prediction_col = predict_language(train_identifier(no_docs))
    assert set(collect_tuples(odd_docs.select(prediction_col))) == {(("und", 0.0),)}
    assert_rows(no_docs.select(prediction_col), [])


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus_rows):
    held_out = (
        queries.document_languages(spark, corpus_dir).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == corpus_rows[row.doc_id]["lang"] for row in held_out])
        >= 0.98
    )
