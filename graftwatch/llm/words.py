"""Vectorized tokenization within a task, processing texts in blocks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 2 * 1024 * 1024

# Lookup tables from byte to character class. A word is a run of bytes with the same non-zero class.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if chr(byte) in whitespace else 1 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in punctuation else WHITESPACE_BYTE_CLASSES[byte]
    for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: The vocabulary of unique words.
        codes: Indices into ``distinct`` for all words, concatenated in text order.
        counts: The number of words in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_words(self.distinct.to_numpy(zero_copy_only=False))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that total at most ``target_size``, excluding each slice's last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of roughly ``block_bytes`` to limit task memory usage. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], block_bytes)
    )


def split_words(
    texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES, lower: bool = False
) -> Words:
    """Tokenize UTF-8 texts using a byte class lookup table. ``lower`` lowercases ASCII letters only."""
    data = b"".join(texts.to_pylist())
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    is_word = class_ids[offsets[:-1]] != 0

    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.lower() if lower else data),
    ]
    words = (
        pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
        .filter(is_word)
        .dictionary_encode()
    )
    counts = np.diff(np.searchsorted(offsets[:-1][is_word], text_offsets))
    return Words(words.dictionary, words.indices.to_numpy(), counts)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next item using the SplitMix64 mixing function."""
    mixed = (hashes + items).view(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)
