import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from graftwatch.llm import queries
from graftwatch.llm.quality import (
    TrainingConfig,
    extract_hashed_ngrams,
    filter_by_quality,
    quality_score,
    train_classifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    return random_text(seed, 40).upper().replace(" ", "!! ")


def test_ngrams_do_not_cross_document_boundaries():
    texts = [b"a b, a b", b"", b"b", b"b b b"]
    doc_indices, features, values = extract_hashed_ngrams(
        pa.array(texts), TrainingConfig()
    )
    for i, counts in enumerate([[1, 1, 1, 2, 2, 2], [], [1], [1, 1, 1, 2]]):
        assert sorted(values[doc_indices == i] ** 2 * sum(counts)) == pytest.approx(
            counts
        )
        assert np.array_equal(
            features[doc_indices == i],
            extract_hashed_ngrams(pa.array([texts[i]]), TrainingConfig())[1],
        )


def test_weights_match_reference_ftrl_updates(spark):
    config = replace(
        TrainingConfig(), n_passes=3, rate=0.5, smoothing=1.0, l1=0.2, l2=0.3
    )
    model = train_classifier(
        documents(spark, [(1, "a b a c a")]),
        make_df(spark, LABELS_SCHEMA, [(1, 1)]),
        config,
    )
    _, features, values = extract_hashed_ngrams(pa.array([b"a b a c a"]), config)
    example = {**dict(zip(features, values)), -1: 1.0}
    z = defaultdict(float)
    n = defaultdict(float)

    def weight(i):
        return (
            0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i])) / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
        )

    for _ in range(3):
        error = 1 / (1 + math.exp(-sum(weight(i) * x for i, x in example.items()))) - 1
        for i, x in example.items():
            z[i] += error * x - (
                (n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * weight(i)
            n[i] += (error * x) ** 2
    assert model.weights[list(example)] == pytest.approx([weight(i) for i in example])


def test_training_handles_edge_cases_and_is_deterministic(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (seed, random_text(seed, 40) if seed % 3 else make_low_quality_text(seed))
            for seed in range(100, 250)
        ),
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(100, 220)]
    labels += [(None, 1), (1, 1), (4, None), (5, 7), (6, 1), (6, 1), (6, 0), (999, 0)]
    docs_df = documents(spark, rows)
    config = replace(TrainingConfig(), max_examples=90)
    model = train_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels), config)
    expected_rows = [row for row in rows if "!!" not in (row[1] or "")]
    assert_rows(
        filter_by_quality(docs_df, model, 0.3),
        collect_tuples(documents(spark, expected_rows)),
    )
    retrained_model = train_classifier(
        docs_df.repartition(5), make_df(spark, LABELS_SCHEMA, labels[::-1]), config
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    model = train_classifier(no_docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(collect_tuples(odd_docs.select(quality_score(model)))) == {(0.5,)}
    assert_rows(filter_by_quality(no_docs, model, 0.3), [])


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scored_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        collect_tuples(scored_df.groupBy("quality").avg("predicted"))
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.1
