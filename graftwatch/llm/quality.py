"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL (follow the regularised leader).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013) for the update rule. Examples are
partitioned across several learners, whose states are averaged after each pass, as in McDonald et al., "Distributed
Training Strategies for the Structured Perceptron" (2010). Only fixed-size states are collected to the driver.

Tokenisation is case-sensitive, and a run of punctuation is a separate token. A token that repeats the previous one
is replaced by a marker, so repetition produces the same feature for any word. A feature's value is the square root
of its relative frequency among the text's n-grams, which gives every text the same L2 norm.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import doc_id, text_bytes
from graftwatch.llm.sampling import bounded_sample
from graftwatch.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    Batches,
    extend_hashes,
    split_words,
    iter_text_blocks,
    iter_text_slices,
)
from graftwatch.scratch import stage, transient_scratch, transient_shuffles

_BLOCK_BYTES = 512 * 1024
_REPEAT_MARKER = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the quality classifier.

    Attributes:
        max_examples: Maximum number of labelled documents sampled for training.
        max_ngram: Maximum n-gram length.
        hash_bits: Feature hash width. The model has ``2 ** hash_bits`` weights plus a bias.
        rate, smoothing: The per-weight learning rate is ``rate / (smoothing + sqrt(sum of squared gradients))``.
        l1, l2: Regularisation strengths. ``l1`` keeps the weights of uninformative features at exactly zero.
    """

    max_examples: int = 30_000
    max_ngram: int = 2
    hash_bits: int = 18
    n_learners: int = 4
    n_passes: int = 4
    rate: float = 16.0
    smoothing: float = 1.0
    l1: float = 0.01
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. ``weights`` holds the hashed feature weights, followed by the bias."""

    training: TrainingConfig
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.weights[-1])
        for text_slice in iter_text_slices(texts, _BLOCK_BYTES):
            text_indices, features, values = extract_hashed_ngrams(
                texts[text_slice], self.training
            )
            margins[text_slice] += np.bincount(
                text_indices,
                self.weights[features] * values,
                text_slice.stop - text_slice.start,
            )
        return _sigmoid(margins)


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the full texts of a bounded sample of documents with a ``quality`` label of 0 or 1.

    Null labels and labels with no matching document are ignored. Examples are deduplicated by id, using the mean
    label and the first text in sort order. With no examples, every text scores 0.5. The result is independent of
    row order and partitioning. Other columns are ignored.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select(doc_id(), text_bytes())
    with transient_scratch(), transient_shuffles(docs.sparkSession):
        sampled_labels = bounded_sample(
            stage(mean_labels.join(texts.select("doc_id"), "doc_id", "semi")),
            training.max_examples,
        )
        partition_id = F.pmod(F.hash("doc_id"), F.lit(training.n_learners))
        labelled_docs = (
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        examples = stage(labelled_docs).repartitionById(
            training.n_learners, partition_id
        )
        shuffled_examples = examples.sortWithinPartitions(F.xxhash64("doc_id"))
        state = np.zeros((2, (1 << training.hash_bits) + 1))
        for _ in range(training.n_passes):
            partition_states = shuffled_examples.mapInArrow(
                partial(_train_partition, training, state), "state binary"
            ).collect()
            if partition_states:
                state = np.mean(
                    [
                        np.frombuffer(row.state).reshape(state.shape)
                        for row in partition_states
                    ],
                    axis=0,
                )
    return QualityModel(training, _compute_ftrl_weights(state, training))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that the full ``text`` is high quality. Null or empty text is scored on the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(text_bytes())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Each row is scored independently."""
    return docs.filter(quality_score(model) >= min_score)


def extract_hashed_ngrams(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format: ``(text indices, feature indices, values)``."""
    words = split_words(texts, PUNCTUATION_BYTE_CLASSES)
    text_indices = words.owners()
    tokens = words.hashes()[words.codes]
    tokens[1:][
        (tokens[1:] == tokens[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = _REPEAT_MARKER

    mask = (1 << training.hash_bits) - 1
    hashes, packed_keys = np.zeros_like(tokens), []
    for offset in range(training.max_ngram):
        last_tokens = tokens[offset:]
        hashes = extend_hashes(hashes[: len(last_tokens)], last_tokens)
        end_text_indices = text_indices[offset:]
        packed_keys.append(
            (end_text_indices << training.hash_bits | hashes & mask)[
                end_text_indices == text_indices[: len(end_text_indices)]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_indices = unique_keys >> training.hash_bits
    return (
        text_indices,
        unique_keys & mask,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_ftrl_weights(state: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the weights that minimise the regularised loss from accumulated linear terms and squared gradients."""
    linear_terms, squared_grad_sums = state
    soft_thresholded = np.sign(linear_terms) * np.maximum(
        np.abs(linear_terms) - training.l1, 0
    )
    return -soft_thresholded / (
        (training.smoothing + np.sqrt(squared_grad_sums)) / training.rate + training.l2
    )


def _train_partition(
    training: TrainingConfig, start: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL pass over a partition and yield the updated state. Empty partitions yield nothing."""
    state, n_examples = start.copy(), 0
    linear_terms, squared_grad_sums = state
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        n_examples += len(block)
        text_indices, all_features, all_values = extract_hashed_ngrams(
            block["text"], training
        )
        row_offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
        for label, row_start, row_end in zip(
            block["label"].to_pylist(), row_offsets, row_offsets[1:]
        ):
            features = np.append(all_features[row_start:row_end], -1)
            values = np.append(all_values[row_start:row_end], 1.0)
            prev_state = state.take(features, axis=1)
            weights = _compute_ftrl_weights(prev_state, training)
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_grad_sums[features] = updated_sums = prev_state[1] + gradient**2
            linear_terms[features] += (
                gradient
                - weights
                * (np.sqrt(updated_sums) - np.sqrt(prev_state[1]))
                / training.rate
            )
    if n_examples:
        yield pa.record_batch({"state": [state.tobytes()]})
