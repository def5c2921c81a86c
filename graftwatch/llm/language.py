"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams they share, up to a
maximum length, divided by the geometric mean of their distinct n-gram counts. With the Nyström method,
each language's one-vs-rest regression function is a weighted sum of kernel values against a few landmark
texts. Executors accumulate the normal equations, which have one row per landmark.

N-grams are hashed to ``hash_bits`` bits, which bounds the spectrum size regardless of text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import text_bytes
from graftwatch.llm.sampling import stratified_bounded_sample
from graftwatch.llm.words import Batches
from graftwatch.scratch import stage, transient_scratch

UNDETERMINED = "und"

_N_SUMMANDS = 12
_MAX_CELLS_PER_MATMUL = 1 << 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the language classifier.

    Attributes:
        examples_per_language: Maximum number of training documents sampled per language.
        n_landmarks: Number of landmarks, chosen round-robin across languages. Languages without one are not learned.
        max_ngram: Maximum n-gram length, in characters.
        ridge: Regularisation penalty on the norm of the regression functions.
    """

    examples_per_language: int = 2000
    n_landmarks: int = 512
    max_ngram: int = 4
    hash_bits: int = 20
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, with its regression functions stored as per-n-gram weights.

    The kernel matrix is the product of the text and landmark presence matrices. The landmark matrix is multiplied
    by the coefficients ahead of time, so scoring a batch of texts takes a single matrix multiplication.

    Attributes:
        ngrams: Sorted n-grams that occur in at least one landmark.
        weights: Weight matrix with one row per n-gram and one column per language.
    """

    training: TrainingConfig
    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return scores of shape ``(n_texts, n_languages)``: near 1 for a text's language and near 0 otherwise."""
        ngram_index = _build_ngram_index(self.ngrams, self.training)
        batch_size = max(1, _MAX_CELLS_PER_MATMUL // (len(self.ngrams) + 1))
        responses = np.empty((len(texts), len(self.languages)))
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            presence = np.zeros((len(batch), len(self.ngrams) + 1), np.float32)
            for row, text in zip(presence, batch):
                ngrams = compute_ngram_spectrum(text, self.training)
                row[ngram_index[ngrams]] = max(1, len(ngrams)) ** -0.5
            responses[start : start + batch_size] = presence[:, :-1] @ self.weights
        return responses


class Landmarks:
    """Bit-packed presence matrix of the landmark texts, with one row per n-gram that occurs in any of them."""

    def __init__(self, spectra: Sequence[np.ndarray], config: TrainingConfig) -> None:
        self.ngrams = np.unique(np.concatenate(spectra))
        self._row_of = _build_ngram_index(self.ngrams, config)
        self._scales = np.array([len(ngrams) ** -0.5 for ngrams in spectra])
        self._bits = np.zeros((len(self.ngrams) + 1, (len(spectra) + 7) // 8), np.uint8)
        for index, ngrams in enumerate(spectra):
            self._bits[self._row_of[ngrams], index // 8] |= 128 >> index % 8

    def kernels(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix of shape ``(n_spectra, n_landmarks)``."""
        rows = (
            np.unpackbits(
                self._bits[self._row_of[ngrams]], axis=1, count=len(self._scales)
            )
            for ngrams in spectra
        )
        return (
            np.array(
                [row.sum(axis=0, dtype=np.int32) / len(row) ** 0.5 for row in rows]
            )
            * self._scales
        )


def compute_ngram_spectrum(text: bytes, config: TrainingConfig) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, lowercased and padded with a space at each end."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros_like(code_points)
    hashes_by_length = []
    for offset in range(config.max_ngram):
        last_chars = code_points[offset:]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ hashes >> 15) + last_chars) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes >> 32 - config.hash_bits)
    sorted_hashes = np.sort(np.concatenate(hashes_by_length)).view(np.int32)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def train_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the full ``text`` of a bounded sample stratified by ``lang``.

    Rows with no language or no letters are skipped, and texts are deduplicated per language. With no examples,
    the model has no languages. The result is independent of row order. Other columns are ignored.
    """

    @F.arrow_udf("array<int>")
    def compute_spectra(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_ngram_spectrum(text.as_py(), config) for text in texts],
            pa.list_(pa.int32()),
        )

    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled_docs = valid_docs.select(F.col("lang").cast("string"), text_bytes())
    with transient_scratch():
        sample = stratified_bounded_sample(
            labelled_docs, "lang", config.examples_per_language
        )
        repartitioned = sample.repartition(_N_SUMMANDS, "draw")
        examples = stage(
            repartitioned.select(
                "lang", "draw", compute_spectra("text").alias("ngrams")
            )
        )
        landmark_candidates = examples.filter(
            F.col("draw") <= config.n_landmarks
        ).orderBy("draw", "lang")
        landmark_rows = landmark_candidates.limit(config.n_landmarks).toArrow()
        if not len(landmark_rows):
            return LanguageModel(
                config, [], np.empty(0, np.int32), np.empty((0, 0), np.float32)
            )
        languages = sorted(set(landmark_rows["lang"].to_pylist()))
        landmark_spectra = landmark_rows["ngrams"].to_numpy()
        landmarks = Landmarks(landmark_spectra, config)
        partial_sums = examples.repartition(_N_SUMMANDS).mapInArrow(
            partial(_accumulate_normal_equations, landmarks, languages), "sums binary"
        )
        sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
            len(landmark_rows), -1
        )

    gram_matrix, moments = np.hsplit(sums, [len(landmark_rows)])
    coefficients = np.linalg.lstsq(
        gram_matrix + config.ridge * landmarks.kernels(landmark_spectra),
        moments,
        rcond=1e-12,
    )[0]
    weights = np.zeros((len(landmarks.ngrams), len(languages)))
    for ngrams, row in zip(landmark_spectra, coefficients):
        weights[np.searchsorted(landmarks.ngrams, ngrams)] += row / len(ngrams) ** 0.5
    return LanguageModel(
        config, languages, landmarks.ngrams, weights.astype(np.float32)
    )


def predict_language(model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` for the full ``text`` and its ``score``, clipped to [0, 1].

    Returns ``UNDETERMINED`` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        has_letter = [
            any(map(str.isalpha, text.as_py().decode(errors="replace")))
            for text in texts
        ]
        undetermined_responses = np.where(has_letter, -np.inf, np.inf)
        responses = model.responses(texts)
        best_indices = np.column_stack([responses, undetermined_responses]).argmax(
            axis=1
        )
        scores = np.where(
            has_letter, np.minimum(responses.max(axis=1, initial=0), 1), 0.0
        )
        predictions = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )

    return identify(text_bytes())


def _build_ngram_index(ngrams: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Build a lookup table from each possible hash to its index in ``ngrams``, or ``len(ngrams)`` if absent."""
    positions = np.full(1 << config.hash_bits, len(ngrams), np.int32)
    positions[ngrams] = np.arange(len(ngrams))
    return positions


def _accumulate_normal_equations(
    landmarks: Landmarks, languages: list[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``[K'K | K'Y]`` over a partition, where K is the kernel matrix and Y the one-hot language labels."""
    sums = None
    for batch in batches:
        kernels = landmarks.kernels(batch["ngrams"].to_numpy(zero_copy_only=False))
        one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
            :, None
        ] == np.array(languages, object)
        batch_sums = kernels.T @ np.hstack([kernels, one_hot_labels])
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        yield pa.record_batch({"sums": [sums.tobytes()]})
