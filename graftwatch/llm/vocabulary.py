"""Corpus token counts and the corresponding unigram model with additive smoothing.

A text is tokenised into its words, with ASCII letters lowercased, followed by one end-of-text token. Tokens are
identified by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import text_bytes
from graftwatch.llm.shards import (
    partition_into_blocks,
    coalesce_blocks,
    map_batches,
    map_shards,
    pack_block,
    build_padded_batch,
    unpack_blocks,
    unpack_block,
)
from graftwatch.llm.words import (
    Batches,
    extend_hashes,
    hash_words,
    iter_text_blocks,
    iter_text_slices,
)
from graftwatch.operators.joins import join_skewed
from graftwatch.operators.rows import union_all
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions, shuffles_sized_for

LEXICON_SIZE = 1 << 20
TOKEN_BLOCK_BYTES = 4 * 1024 * 1024

# Text slices of this size stay in the CPU cache while their words are hashed.
_CACHED_BYTES = 256 * 1024
# Words up to this length use vectorised hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_EIGHT_SPACES = int.from_bytes(b" " * 8)
_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)

_COUNT_BATCH_SIZE = 1 << 20
# Distinct tokens take far less space than the source texts, so aggregating their counts needs fewer tasks.
_PARTITIONS_PER_REDUCER = 8

_COUNTS_SCHEMA = pa.schema({"token": pa.int64(), "count": pa.int64()})
_PER_TEXT_TYPE = pa.list_(pa.int64())
_ENCODED_SCHEMA = pa.schema(
    {
        "tokens": pa.binary(),
        "n_tokens": _PER_TEXT_TYPE,
        "key": _PER_TEXT_TYPE,
        "doc_id": _PER_TEXT_TYPE,
    }
)
_TERMS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "token": pa.int64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, in descending frequency order. Small enough to send to every task."""

    tokens: pd.Index
    counts: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode lexicon tokens as their 1-based rank, which packs into few bytes. Other tokens keep their hash."""
        codes = self.tokens.get_indexer(hashes) + 1
        rare_indices = np.flatnonzero(codes == 0)
        codes[rare_indices] = hashes[rare_indices]
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token codes and the token count of each text."""
        hashes, lengths = _tokenise(texts)
        return self.codes(hashes), lengths


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``(token, count)``, with its totals and its lexicon."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon

    @classmethod
    def of(cls, table: DataFrame, lexicon_size: int = LEXICON_SIZE) -> Self:
        # N tokens have fewer than sqrt(2N) distinct counts, so the histogram is safe to collect.
        histogram = (
            table.groupBy("count")
            .agg(F.count("*").alias("n"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts = histogram["count"].to_numpy()
        count_frequencies = histogram["n"].to_numpy()
        count_cutoff = int(
            counts[np.cumsum(count_frequencies) > lexicon_size].max(initial=0)
        )
        frequent_tokens = table.where(F.col("count") > count_cutoff).toArrow()
        ranked_tokens = frequent_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        lexicon = Lexicon(
            pd.Index(ranked_tokens["token"].to_numpy()),
            ranked_tokens["count"].to_numpy(),
        )
        return cls(
            table,
            int(counts @ count_frequencies),
            int(count_frequencies.sum()),
            lexicon,
        )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``(token, count)`` aggregated over all documents."""
    with shuffles_sized_for(docs):
        n_shards = ceil(
            get_shuffle_partitions(docs.sparkSession) / _PARTITIONS_PER_REDUCER
        )
    blocks = map_batches(
        docs.select(text_bytes()), partial(_emit_partial_counts, n_shards)
    )
    return map_shards(blocks, n_shards, _reduce_counts, _COUNTS_SCHEMA)


def encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode ``text`` as token codes, one row per block of texts, keeping ``key`` and ``doc_id`` if present."""
    return map_batches(texts, partial(_encode_batches, lexicon), _ENCODED_SCHEMA)


def iter_encoded_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array | None, pa.Array | None]]:
    """Yield the flattened tokens and the per-text lengths, keys and ids for each row of ``encode_texts``."""
    for batch in batches:
        for tokens, lengths, keys, doc_ids in zip(
            *(batch[name] for name in _ENCODED_SCHEMA.names)
        ):
            yield unpack_block(tokens.as_py())[
                0
            ], lengths.values.to_numpy(), keys.values, doc_ids.values


def compute_additive_smoothing_terms(
    encoded: DataFrame, vocabulary: Vocabulary, pseudo_count: float
) -> DataFrame:
    """Return terms that sum to the additively smoothed score of each encoded ``(key, doc_id, text)``.

    Each text produces one row with ``doc_id`` and ``n_tokens``, which also accounts for its lexicon tokens.
    Only out-of-lexicon tokens are joined with the vocabulary. All rows contribute to ``n_known`` and ``base_score``.
    """
    counts = vocabulary.lexicon.counts
    terms = stage(
        map_batches(
            encoded,
            partial(_compute_lexicon_terms, counts, pseudo_count),
            _TERMS_SCHEMA,
        )
    )
    log_total = float(
        np.log10(vocabulary.n_tokens + pseudo_count * (vocabulary.n_distinct + 1))
    )
    lexicon_terms = terms.where(F.col("token").isNull()).select(
        "key",
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
    )
    rare_tokens = terms.where(F.col("token").isNotNull()).select("key", "token")
    rare_counts = vocabulary.table.where(
        F.col("count") < int(counts.min(initial=vocabulary.n_tokens + 1))
    )
    rare_terms = join_skewed(rare_tokens, rare_counts, ["token"], "left").select(
        "key",
        F.col("count").isNotNull().cast("long").alias("n_known"),
        F.log10(F.zeroifnull("count") + pseudo_count).alias("base_score"),
    )
    return union_all([lexicon_terms, rare_terms])


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    hashes, lengths = zip(
        *(
            _hash_tokens(texts[text_slice])
            for text_slice in iter_text_slices(texts, _CACHED_BYTES)
        )
    )
    return np.concatenate(hashes), np.concatenate(lengths)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = b" ".join([b"", *texts.to_pylist(), b" " * 8]).lower()
    as_bytes = np.frombuffer(data, np.uint8)
    is_space = (as_bytes == 0x20) | ((as_bytes >= 0x09) & (as_bytes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    int64_windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        # Words contain no spaces, so a result byte is 0 only past the end of the word.
        return (int64_windows[offsets] ^ _EIGHT_SPACES) & _PREFIX_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )

    hashes, pending = extend_hashes(read_chunks(starts, sizes), 0), np.flatnonzero(
        sizes > 8
    )
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = extend_hashes(
            hashes[pending],
            read_chunks(starts[pending] + offset, sizes[pending] - offset),
        )
        pending = pending[sizes[pending] > offset + 8]
    hashes[pending] = hash_words(
        data[start : start + size]
        for start, size in zip(starts[pending], sizes[pending])
    )
    text_ends = np.searchsorted(
        starts, np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    )
    return (
        np.insert(hashes, text_ends, hash_words([b""])),
        np.diff(text_ends, prepend=0) + 1,
    )


def _emit_partial_counts(n_shards: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    blocks = (
        _tokenise(block["text"])[0]
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES)
    )
    for partial_counts in coalesce_blocks(
        (np.vstack(np.unique(hashes, return_counts=True)) for hashes in blocks),
        _COUNT_BATCH_SIZE,
    ):
        totals = _sum_counts_by_hash(*partial_counts)
        yield partition_into_blocks(totals, totals[0] % n_shards, kind=0)


def _reduce_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 0), np.int64)
    for partial_counts in coalesce_blocks(
        (block for _, block in unpack_blocks(batches)), _COUNT_BATCH_SIZE
    ):
        totals = _sum_counts_by_hash(*np.hstack([totals, partial_counts]))
    yield pa.record_batch(list(totals), _COUNTS_SCHEMA)


def _sum_counts_by_hash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct hashes and the total count for each."""
    group_ids, distinct_hashes = pd.factorize(hashes)
    return np.vstack([distinct_hashes, np.bincount(group_ids, counts).astype(np.int64)])


def _encode_batches(lexicon: Lexicon, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
        tokens, lengths = lexicon.encode(block["text"])
        id_columns = {
            name: [block[name].to_pylist()]
            for name in block.schema.names
            if name != "text"
        }
        yield build_padded_batch(
            _ENCODED_SCHEMA,
            tokens=[pack_block(tokens[None])],
            n_tokens=[lengths],
            **id_columns
        )


def _compute_lexicon_terms(
    counts: np.ndarray, pseudo_count: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    log_counts = np.pad(np.log10(counts + pseudo_count), 1)
    for tokens, lengths, keys, doc_ids in iter_encoded_blocks(batches):
        rare_indices = np.flatnonzero(tokens.view(np.uint64) > len(counts))
        text_ends = np.cumsum(lengths)
        text_indices = np.searchsorted(text_ends, rare_indices, side="right")
        yield build_padded_batch(
            _TERMS_SCHEMA,
            key=keys,
            doc_id=doc_ids,
            n_tokens=lengths,
            n_known=lengths - np.bincount(text_indices, minlength=len(lengths)),
            log_counts=np.add.reduceat(
                log_counts.take(tokens, mode="clip"), text_ends - lengths
            ),
        )
        yield build_padded_batch(
            _TERMS_SCHEMA, key=keys.take(text_indices), token=tokens[rare_indices]
        )
