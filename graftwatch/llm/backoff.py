"""Katz backoff estimation and the sharding scheme for the tables of a single n-gram order.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer" (1987). Let h' be the context h without its first token:

    P(w | h) = (c(hw) - discount(c(hw))) / c(h)   if hw was seen,
    P(w | h) = backoff(h) * P(w | h')             otherwise.

Tables are columnar: each matrix row stores one table column. A shard stores n-grams (tokens and count) and contexts
(tokens and the lower-order probability mass of their observed continuations); records for the same context are
summed. ``SharedTables`` stores the tokens, denominator and backoff weight of the hot contexts. Denominators and
weights for the other contexts are computed when their shard is loaded.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd

from graftwatch.llm.words import extend_hashes

START_TOKEN = 0
MAX_DISCOUNTED_COUNT = 5
# One bucket per count up to the highest that the discounts need, plus an overflow bucket for all higher counts.
N_COUNT_CLASSES = MAX_DISCOUNTED_COUNT + 3

# Batch size that keeps the hashes in the CPU cache while they are mixed.
_CACHED_ROWS = 15_000
# There are at most four hot tokens per shard, so they occupy only a small fraction of the slots.
_SLOTS_PER_SHARD = 128


def compute_good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discount to subtract from each count, given the number of n-grams with each count.

    Counts above ``MAX_DISCOUNTED_COUNT`` are not discounted. Where the estimate is not a valid discount, as on a
    tiny or heavily duplicated corpus, it falls back to 0.5.
    """
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        adjusted_count = (
            (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
        )
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        ratio = (adjusted_count / count - correction) / (1 - correction)
    discounts = np.zeros(N_COUNT_CLASSES)
    discounts[count] = np.where(
        (ratio > 0) & (ratio < 1) & (correction < 1), count * (1 - ratio), 0.5
    )
    return discounts


def count_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, N_COUNT_CLASSES - 1)


def build_context_table(
    tokens: np.ndarray,
    total_count: np.ndarray,
    total_discount: np.ndarray,
    lower_order_mass: np.ndarray,
) -> np.ndarray:
    """Compute each context's denominator and the backoff weight that makes its probabilities sum to one.

    A context with no discounted continuations leaves no probability mass for backoff. It gets a pseudocount of
    one for unseen tokens, so that no token has zero probability.

    Args:
        total_count: The sum of the counts of each context's observed continuations.
        total_discount: The sum of the discounts subtracted from those counts.
        lower_order_mass: The sum of those continuations' probabilities given the lower-order context.
    """
    pseudocount = total_discount == 0
    denominator = total_count.astype(np.int64) + pseudocount
    weight = (
        (total_discount + pseudocount)
        / denominator
        / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    )
    return np.vstack([tokens, denominator, weight.view(np.int64)])


def ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token in a batch of texts, left-padding each text with ``START_TOKEN``."""
    starts = np.cumsum(lengths) - lengths
    grams = np.empty((order, len(tokens)), np.int64)
    grams[-1] = tokens
    for position in reversed(range(order - 1)):
        grams[position, 1:] = grams[position + 1, :-1]
        grams[position, starts] = START_TOKEN
    return grams


def compute_ngram_keys(tokens: np.ndarray) -> np.ndarray:
    """Compute a 64-bit key for each token sequence: the last token plus a hash of the preceding tokens."""
    keys = np.zeros(tokens.shape[1], np.int64)
    for start in range(0, len(keys) if len(tokens) else 0, _CACHED_ROWS):
        batch = slice(start, start + _CACHED_ROWS)
        np.add(
            reduce(extend_hashes, tokens[:-1, batch], 0),
            tokens[-1, batch],
            out=keys[batch],
        )
    return keys


def assign_hash_shards(tokens: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each token sequence to a shard by hash partitioning."""
    return extend_hashes(compute_ngram_keys(tokens), 0) % n_shards


def sort_by_context(ngram_counts: np.ndarray) -> np.ndarray:
    """Sort n-gram counts approximately by reversed context, which improves compression."""
    *context, word, _ = ngram_counts.view(np.uint64)
    index_bits = max(len(word).bit_length(), 2)
    rank_bits = (64 - index_bits) // 2
    high_bit = 1 << rank_bits - 1
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    keys = np.arange(len(word), dtype=np.uint64)
    for tokens, shift in zip(
        [*reversed(context), word], (index_bits + rank_bits, index_bits)
    ):
        keys |= np.minimum(tokens, tokens & high_bit - 1 | high_bit) << shift
    keys.sort()
    keys &= (1 << index_bits) - 1
    return ngram_counts.take(keys.view(np.int64), axis=1)


def find_run_starts(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical token sequences."""
    is_start = np.ones(tokens.shape[1], bool)
    is_start[1:] = (tokens[:, 1:] != tokens[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def factorize_ngrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token sequences and the index of each input sequence among them."""
    codes, keys = pd.factorize(compute_ngram_keys(tokens))
    unique_indices = np.empty(len(keys), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return tokens.take(unique_indices, axis=1), codes


class ShardRouter:
    """Routes n-grams to shards.

    All continuations of a context are co-located, so its backoff weight is available locally. The shard key is the
    context's last token, which usually co-locates an n-gram with its lower-order suffix. If that token is hot, the
    full context is the key. Continuations of a hot context are spread across all shards. Hot n-grams and contexts
    are replicated to every shard.
    """

    def __init__(
        self,
        n_shards: int,
        hot_tokens: np.ndarray,
        hot_contexts: np.ndarray,
        hot_grams: np.ndarray | None = None,
    ) -> None:
        self.n_shards = n_shards
        self.hot_tokens = hot_tokens
        self.hot_contexts = hot_contexts
        self._hot_contexts = pd.Index(compute_ngram_keys(hot_contexts))
        self._hot_grams = (
            None if hot_grams is None else pd.Index(compute_ngram_keys(hot_grams))
        )
        # A token's low bits select its slot. Frequent tokens are encoded by rank, so they are assigned round-robin.
        self._slot_mask = (1 << (_SLOTS_PER_SHARD * n_shards).bit_length()) - 1
        self._slot_shards = (np.arange(self._slot_mask + 1) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        self._slot_shards[hot_tokens & self._slot_mask] = n_shards

    def shard_of(self, grams: np.ndarray, salt: np.ndarray | None = None) -> np.ndarray:
        """Return each n-gram's shard. If ``salt`` is given, hot n-grams are routed by the hash of their salt values."""
        shards = self._slot_shards.take(grams[-2:][0] & self._slot_mask)
        indices = np.flatnonzero(shards == self.n_shards)
        keys = compute_ngram_keys(grams[:-1].take(indices, axis=1))
        shards[indices] = assign_hash_shards(keys[None], self.n_shards)
        indices = indices[self._hot_contexts.get_indexer(keys) >= 0]
        keys = compute_ngram_keys(grams.take(indices, axis=1))
        shards[indices] = assign_hash_shards(keys[None], self.n_shards)
        if salt is not None:
            indices = indices[self._hot_grams.get_indexer(keys) >= 0]
            shards[indices] = assign_hash_shards(
                salt.take(indices, axis=1), self.n_shards
            )
        return shards

    def may_be_hot(self, grams: np.ndarray) -> np.ndarray:
        """Return the indices of n-grams whose tokens all map to hot slots. No other n-gram can be hot."""
        indices = np.arange(grams.shape[1])
        for tokens in grams:
            indices = indices[
                self._slot_shards.take(tokens[indices] & self._slot_mask)
                == self.n_shards
            ]
        return indices

    def hot_number(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's one-based index among the hot contexts, or 0 if it is not hot."""
        return self._hot_contexts.get_indexer(compute_ngram_keys(contexts)) + 1


@dataclass(frozen=True)
class SharedTables:
    """The tables of one n-gram order that are sent to every task: discounts and hot tokens, n-grams and contexts."""

    n_shards: int
    given_up: np.ndarray
    tokens: np.ndarray
    grams: np.ndarray
    contexts: np.ndarray

    def routing(self) -> ShardRouter:
        return ShardRouter(
            self.n_shards, self.tokens, self.contexts[:-2], self.grams[:-1]
        )

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted probabilities of tokens with these counts. Only valid for the unigram tables."""
        return (counts - self.given_up[count_class(counts)]) / self.contexts[-2, 0]


class ShardLookup:
    """An in-memory lookup index over the shared tables and one shard of an n-gram order."""

    def __init__(
        self, shared: SharedTables, grams: list[np.ndarray], contexts: list[np.ndarray]
    ) -> None:
        gram_tables = [shared.grams, *grams]
        n_hot = shared.contexts.shape[1]
        all_contexts = np.hstack(
            [np.vstack([shared.contexts[:-2], np.zeros(n_hot, np.int64)]), *contexts]
        )
        context_ids, keys = pd.factorize(compute_ngram_keys(all_contexts[:-1]))
        lower_order_mass = np.bincount(context_ids, all_contexts[-1].view(np.float64))
        self._contexts = pd.Index(keys)
        self._grams = pd.Index(
            np.concatenate([compute_ngram_keys(table[:-1]) for table in gram_tables])
        )

        context_ids = self._contexts.get_indexer(
            np.concatenate([compute_ngram_keys(table[:-2]) for table in gram_tables])
        )
        counts = np.concatenate([table[-1] for table in gram_tables])
        discounts = shared.given_up[count_class(counts)]
        total_count, total_discount = (
            np.bincount(context_ids, values, len(keys))
            for values in (counts, discounts)
        )
        context_table = build_context_table(
            keys, total_count, total_discount, lower_order_mass
        )
        context_table[-2:, :n_hot] = shared.contexts[-2:]
        self._probabilities = np.append(
            (counts - discounts) / context_table[-2][context_ids], 0.0
        )
        self._weights = np.append(context_table[-1].view(np.float64), 1.0)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram's last token, or 0 for unseen n-grams."""
        return self._probabilities[self._grams.get_indexer(compute_ngram_keys(grams))]

    def backoff_weight(self, contexts: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context, or 1 for unseen contexts."""
        return self._weights[self._contexts.get_indexer(compute_ngram_keys(contexts))]
