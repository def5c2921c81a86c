"""Byte-level BPE encoding and decoding, using recursive CTEs in an embedded DuckDB instance per partition.

A regex pre-tokenizes each text into words. Each word missing from the task's cache is exploded into one row per
token position. The rows are joined with the merge table, and each word's leftmost lowest-rank pair is merged
until no mergeable pair remains. Decoding is an ordered aggregation. No shuffle is required.
"""

import os
import re
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, pairwise
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import doc_id, text_bytes
from graftwatch.llm.words import Batches, slice_by_size, iter_text_blocks

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them; tiktoken treats them as punctuation.
_POST_UNICODE_16_CHARS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
_POST_UNICODE_16_RE = re.compile(f"[{_POST_UNICODE_16_CHARS}]")

LONG_WORD_BYTES = 128

_BLOCK_BYTES = 2 * 1024 * 1024
_BLOCK_TOKENS = 256 * 1024
_REMEMBERED_BYTES = 4 * 1024 * 1024

# Each row holds a token (byte offsets "start" to "middle") and its successor (up to "stop"). Merging a pair
# drops its row and writes the merged token into both adjacent rows.
_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS middle, start + 2 AS stop, token, successor, false AS done FROM positions
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, (rank::BIGINT << 32) + start) AS first,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS last
            FROM tokens JOIN merges USING (token, successor)
            WHERE NOT done
            GROUP BY word
        )
        SELECT word, if(middle = last, first, start), middle, if(middle = first, last, stop),
               if(middle = last, rank, token), if(middle = first, rank, successor), rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT done AND start IS DISTINCT FROM first
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

# One merge per iteration takes quadratic time on very long words. Unless a merge can create a lower-rank pair,
# all pairs of the same rank can be merged in one iteration: left to right, skipping every other one in overlaps.
_MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS middle, start + 2 AS stop, token, successor, false AS done FROM positions
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, start, stop, rank, leads_lower FROM tokens JOIN merges USING (token, successor) WHERE NOT done
        ), best AS MATERIALIZED (
            SELECT word, min(rank) AS rank FROM pairs GROUP BY word
        ), lowest AS (
            SELECT *, row_number() OVER along AS n, coalesce(lag(stop) OVER along <= start, true) AS is_apart
            FROM pairs JOIN best USING (word, rank)
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), chosen AS MATERIALIZED (
            SELECT word, start, stop FROM lowest
            WHERE n = 1 OR NOT leads_lower
            QUALIFY (n - max(if(is_apart, n, 0)) OVER (PARTITION BY word ORDER BY n)) % 2 = 0
        )
        SELECT t.word, coalesce(behind.start, t.start), t.middle, coalesce(ahead.stop, t.stop),
               if(behind.start IS NULL, token, rank), if(ahead.start IS NULL, successor, rank), rank IS NULL
        FROM tokens t
        ANTI JOIN chosen ON chosen.start = t.start
        LEFT JOIN chosen behind ON behind.word = t.word AND behind.stop = t.middle
        LEFT JOIN chosen ahead ON ahead.word = t.word AND ahead.start = t.middle
        LEFT JOIN best ON best.word = t.word
        WHERE NOT done
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

_DECODE_SQL = """
SELECT text, if(count(hex) = count(*), unhex(array_to_string(list(hex ORDER BY position), '')), NULL) AS decoded
FROM positions LEFT JOIN spellings USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Tokenizer:
    """A fixed-size BPE vocabulary, copied to every task. A token's rank is also its id.

    Attributes:
        merges: Table of ``(token, successor, rank, leads_lower)``. Each row holds the pair that merges into token
            ``rank``, and whether that token appears in a lower-rank pair.
    """

    ranks: Mapping[bytes, int]
    merges: pa.Table
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Self:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        merge_rules = [
            (*pair, rank)
            for token, rank in ranks.items()
            if (pair := _find_merge_pair(token, ranks))
        ]
        token, successor, rank = np.array(merge_rules, np.int32).reshape(-1, 3).T
        in_lower_rank_pair = np.isin(
            rank, np.append(token[token > rank], successor[successor > rank])
        )
        merges = pa.table(
            {
                "token": token,
                "successor": successor,
                "rank": rank,
                "leads_lower": in_lower_rank_pair,
            }
        )
        return cls(ranks, merges, pattern)

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a file with one Base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls.from_ranks(
            {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
            pattern,
        )


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, matching tiktoken's encoding without special tokens.

    Null or empty text yields an empty array. Invalid UTF-8 bytes are encoded like punctuation, so they are
    preserved. Rows with a null or duplicate id are encoded normally, and other columns are ignored.
    """
    texts_df = docs_df.select(doc_id(), text_bytes())
    return texts_df.mapInArrow(
        partial(_encode_batches, tokenizer, False), "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` to bytes and return ``(doc_id, decoded)``.

    ``decoded`` is null if ``ids`` is null or contains a null or unknown id.
    """
    ids_df = encoded_df.select(
        doc_id(), F.col("ids").try_cast("array<int>").alias("ids")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, tokenizer), "doc_id long, decoded binary"
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode each document in a single pass, returning ``(doc_id, ids, decoded)``."""
    texts_df = docs_df.select(doc_id(), text_bytes())
    return texts_df.mapInArrow(
        partial(_encode_batches, tokenizer, True),
        "doc_id long, ids array<int>, decoded binary",
    )


class Codec:
    """A per-task encoder and decoder with its own DuckDB database and a bounded cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._ranks = tokenizer.ranks
        self._split = _build_splitter(tokenizer.pattern)
        self._strict_split = _build_splitter(_restrict_to_unicode_16(tokenizer.pattern))
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.execute("SET enable_progress_bar = false")
        self._database.from_arrow(tokenizer.merges).create("merges")
        vocab = {
            "token": pa.array(self._ranks.values(), pa.int32()),
            "hex": [token.hex() for token in self._ranks],
        }
        self._database.from_arrow(pa.table(vocab)).create("spellings")

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return each text's token ids, switching to the slower Unicode 16 splitter once a character requires it."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._forget()
        word_indices = [self._numbered_words(text) for text in texts]
        uncached_words = list(islice(self._numbers, len(self._known), None))
        if self._split is not self._strict_split and _POST_UNICODE_16_RE.search(
            "".join(uncached_words)
        ):
            self._split = self._strict_split
            self._forget()
            return self.encode(texts)
        uncached_bytes = [
            word.encode(errors="surrogateescape") for word in uncached_words
        ]
        self._known = pa.concat_arrays([self._known, self._contract(uncached_bytes)])
        self._known_bytes += sum(map(len, uncached_bytes))
        tokens = self._known.take(
            pa.chunked_array(word_indices, pa.int32()).combine_chunks()
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.cumsum([0, *map(len, word_indices)])), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = [b"" if is_valid else None for is_valid in ids.is_valid().to_pylist()]
        lengths = pc.fill_null(ids.value_lengths(), 0).to_numpy()
        for chunk in slice_by_size(lengths, _BLOCK_TOKENS):
            tokens = ids[chunk].flatten()
            text_idx = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), lengths[chunk]
            )
            rows = self._run(
                _DECODE_SQL,
                text=text_idx,
                position=np.arange(len(tokens), dtype=np.int32),
                token=tokens,
            )
            for i, content in zip(
                rows["text"].to_pylist(), rows["decoded"].to_pylist()
            ):
                decoded[i] = content
        return pa.array(decoded, pa.binary())

    def _forget(self) -> None:
        """Reset the cache. Words are indexed in first-seen order; ``_known`` holds their token ids in that order."""
        self._numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self._known = pa.array([], pa.list_(pa.int32()))
        self._known_bytes = 0

    def _numbered_words(self, text: bytes) -> np.ndarray:
        words = self._split(text.decode(errors="surrogateescape"))
        return np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words))

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        """Apply BPE merges and return each word's token ids. Words already in the vocabulary skip merging."""
        lengths = np.fromiter(map(len, words), np.int64)
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        successors = np.roll(tokens, -1)
        successors[np.cumsum(lengths) - 1] = -1
        word_indices = np.arange(len(words), dtype=np.int32)
        byte_to_word = np.repeat(word_indices, lengths)

        vocab_ids = np.fromiter((self._ranks.get(word, -1) for word in words), np.int32)
        is_token = vocab_ids >= 0
        is_long = lengths > LONG_WORD_BYTES
        results = [
            pa.table({"word": word_indices[is_token], "token": vocab_ids[is_token]})
        ]
        for query, mask in (
            (_MERGE_SQL, ~is_token & ~is_long),
            (_MERGE_LONG_WORDS_SQL, ~is_token & is_long),
        ):
            if mask.any():
                pos = np.flatnonzero(mask[byte_to_word]).astype(np.int32)
                results.append(
                    self._run(
                        query,
                        word=byte_to_word[pos],
                        start=pos,
                        token=tokens[pos],
                        successor=successors[pos],
                    )
                )
        rows = pa.concat_tables(results).sort_by("word")
        offsets = np.searchsorted(rows["word"].to_numpy(), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), rows["token"].combine_chunks()
        )

    def _run(self, query: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        return (
            self._database.register("positions", pa.table(columns))
            .sql(query)
            .to_arrow_table()
        )


def _build_splitter(pattern: str) -> Callable[[str], list[str]]:
    # concurrent=False avoids releasing and reacquiring the GIL for every word.
    return partial(regex.compile(pattern).findall, concurrent=False)


def _restrict_to_unicode_16(pattern: str) -> str:
    """Restrict the pattern's letter and digit classes to their Unicode 16 definitions."""
    return "(?V1)" + re.sub(
        r"\\p\{[LN][a-z]?\}",
        lambda match: f"[{match[0]}--{_POST_UNICODE_16_RE.pattern}]",
        pattern,
    )


def _find_merge_pair(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Recover the pair that merges into ``token``, which rank files omit. The pair is the same in every word."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        mergeable = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not mergeable:
            return None
        _, i = min(mergeable)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def _encode_batches(
    tokenizer: Tokenizer, with_decoded: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    with closing(Codec(tokenizer)) as codec:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoded = pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": codec.encode(block["text"].to_pylist()),
                }
            )
            yield (
                encoded.append_column("decoded", codec.decode(encoded["ids"]))
                if with_decoded
                else encoded
            )


def _decode_batches(tokenizer: Tokenizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    with closing(Codec(tokenizer)) as codec:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )
