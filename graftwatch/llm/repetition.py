"""Quality rules for within-document repetition, detected with a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, and form an interval in which the longest
common prefix (LCP) of neighbours is at least that prefix's length. The innermost LCP interval containing a
suffix gives the longest repeated substring that starts there. Repeats not contained in the preceding one are
the text's maximal repeats, and their union covers every repeated position.

Runs in a single pass with no shuffle. Each block of texts shares one suffix array, with disjoint symbols per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import doc_id, text_bytes
from graftwatch.llm.words import Batches, split_words, iter_text_blocks

# Characters typical of markup and low-quality text.
SYMBOLS = b"#*$%&|<>"

_BLOCK_BYTES = 512 * 1024
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter.

    Attributes:
        min_repeat_words: Minimum repeat length in words. Shorter repeats are ordinary language and are ignored.
        max_covered_fraction: Maximum fraction of word characters covered by repeats.
        max_repeat_words: Maximum length of the longest repeat, in words.
    """

    min_repeat_words: int = 5
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 100


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return one row per input row with its ``doc_id``, repetition metrics and a ``within_limits`` flag.

    A repeat is a word sequence that occurs at least twice in the text. All occurrences count, including
    overlapping ones. ``spans`` are the ranges covered by repeats, as 0-based word positions with ``stop`` exclusive.
    They contain ``n_repeat_words`` words and ``repeat_chars`` code points, and ``covered_fraction`` is
    ``repeat_chars / word_chars``. ``longest_repeat`` is in words. ``n_symbols`` counts ``SYMBOLS``, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    Limits are inclusive. A null or empty text has all metrics 0 and is within the limits. Rows with a null or
    duplicate id are evaluated normally. Other columns are ignored.
    """
    if limits.min_repeat_words < 1:
        raise ValueError("A repeat has at least one word")
    metrics = docs.select(doc_id(), text_bytes()).mapInArrow(
        partial(_compute_metrics, limits.min_repeat_words), _METRICS_SCHEMA
    )
    covered_fraction = F.coalesce(
        F.try_divide("repeat_chars", "word_chars"), F.lit(0.0)
    )
    within_limits = (covered_fraction <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_repeat_words
    )
    return metrics.withColumns(
        {"covered_fraction": covered_fraction, "within_limits": within_limits}
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks from every step are kept
    so that LCPs can be computed by binary lifting.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    tied, keys = suffix_array.copy(), symbols
    ranks_by_step: list[np.ndarray] = []
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffix_array[tied]
        keys = (
            rank[starts].astype(np.int64) * len(symbols)
            + rank[starts + (1 << len(ranks_by_step))]
        )
        ranks_by_step.append(rank.copy())

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for step in reversed(range(len(ranks_by_step) - 1)):
        matches = np.flatnonzero(
            ranks_by_step[step][left] == ranks_by_step[step][right]
        )
        left[matches] += 1 << step
        right[matches] += 1 << step
    return suffix_array, left - suffix_array[:-1]


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the length of the maximal repeat starting at each position, or 0 if none reaches ``min_length``."""
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    is_maximal = np.diff(repeat_lengths, prepend=0) >= 0
    return np.where(is_maximal & (repeat_lengths >= min_length), repeat_lengths, 0)


def _compute_metrics(
    min_repeat_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words, texts = split_words(block["text"]), block["text"].to_pylist()
        sentinel = len(words.distinct)
        lengths = words.counts + 1
        starts = np.cumsum(lengths) - lengths
        codes = np.insert(words.codes, np.cumsum(words.counts), sentinel)
        char_counts = np.append(
            pc.utf8_length(words.distinct.view(pa.large_string())).to_numpy(), 0
        )[codes]

        repeat_lengths = find_maximal_repeats(
            np.repeat(np.arange(len(texts)), lengths) * (sentinel + 1) + codes,
            min_repeat_words,
        )
        positions = np.arange(len(codes))
        is_covered = np.maximum.accumulate(positions + repeat_lengths) > positions
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "word_chars": np.add.reduceat(char_counts, starts),
                "n_symbols": [
                    len(text) - len(text.translate(None, SYMBOLS)) for text in texts
                ],
                "n_dup_lines": [_count_repeated_lines(text) for text in texts],
                "n_repeat_words": np.add.reduceat(is_covered, starts, dtype=np.int64),
                "repeat_chars": np.add.reduceat(char_counts * is_covered, starts),
                "longest_repeat": np.maximum.reduceat(repeat_lengths, starts),
                "spans": _find_covered_spans(is_covered, starts),
            }
        )


def _find_covered_spans(is_covered: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """Return the spans of covered positions in each text. Sentinels are never covered, so no span crosses texts."""
    start, stop = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    offsets = np.append(np.searchsorted(start, text_starts), len(start))
    span_text_starts = np.repeat(text_starts, np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [start - span_text_starts, stop - span_text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
