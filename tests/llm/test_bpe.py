import random
import sys
from contextlib import closing
from hashlib import sha256
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from graftwatch.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tests.support import assert_rows, make_df, collect_tuples

CHARACTERS = st.characters(exclude_categories=["Cs"]) | st.sampled_from(
    " \n\x1c\x85'sea1"
)


def build_reference_encoder(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file(queries.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_reference_encoder(tokenizer)


@pytest.fixture(scope="module")
def codec(tokenizer):
    with closing(bpe.Codec(tokenizer)) as bpe_codec:
        yield bpe_codec


def assert_round_trip(codec, texts, reference_encoder):
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [reference_encoder(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(CHARACTERS), max_size=9))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected_ids, texts):
    assert_round_trip(codec, texts, expected_ids)


def test_recent_unicode_letters_and_digits_match_tiktoken(tokenizer, expected_ids):
    with closing(bpe.Codec(tokenizer)) as codec:
        for texts in (
            ["it's plain"],
            ["it's", "a\ua7ce's \U000323b0'll", "1\U00011de0't"],
            ["a\ua7ce's", "it's"],
        ):
            assert_round_trip(codec, texts, expected_ids)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_tokenizer = bpe.Tokenizer.from_ranks(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    expected = bytes(build_reference_encoder(byte_tokenizer)(all_chars)).decode()
    assert not set(
        regex.findall(bpe._restrict_to_unicode_16(pattern), all_chars)
    ) ^ set(expected)


def test_very_long_words_round_trip(codec, expected_ids):
    texts = [
        "a" * 20_001,
        " " * 9_000 + "x",
        "ab" * 5_000,
        "!" * 999,
        random_text(1, 900, "etaoiné").replace(" ", ""),
    ]
    assert_round_trip(codec, [*texts, "<|endoftext|>"], expected_ids)
    assert codec.decode(codec.encode([b"ha" * 500_000])).to_pylist() == [
        b"ha" * 500_000
    ]


def test_encoding_is_correct_after_cache_eviction(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1000)
    for seed in (1, 1, 2, 3, 1, 2):
        assert_round_trip(
            codec,
            [random_text(seed, 200), "", "b" * 200 + random_text(seed, 9)],
            expected_ids,
        )


def test_supports_arbitrary_merge_rank_order():
    rng = random.Random(3)
    tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in product(b"ab", repeat=length)
    ]
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 50)
    tokenizer = bpe.Tokenizer.from_ranks(
        {token: rank for rank, token in enumerate(vocabulary)}
    )
    texts = ["".join(rng.choices("aab", k=length)) for length in range(1, 200, 3)]
    with closing(bpe.Codec(tokenizer)) as codec:
        assert_round_trip(
            codec,
            texts + [token.decode() for token in tokens],
            build_reference_encoder(tokenizer),
        )


def test_invalid_utf8_round_trips(codec):
    # Deliberately corrupted text.
    assert codec.decode(codec.encode([b"a\xff\xc3 b"])).to_pylist() == [b"a\xff\xc3 b"]


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, tokenizer, expected_ids
):
    encoded = bpe.encode(odd_docs, tokenizer)
    assert collect_tuples(encoded) == [
        (doc_id, expected_ids(text or "")) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_tuples(bpe.decode(encoded, tokenizer)) == [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(bpe.encode_and_decode(no_docs, tokenizer), [])


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = [
        (1, [0, 99_999]),
        (2, None),
        (3, [0, None]),
        (4, [1 << 40]),
        (5, []),
        (6, [0, 0]),
    ]
    decoded = bpe.decode(
        make_df(spark, "doc_id long, ids array<long>", rows), tokenizer
    )
    assert collect_tuples(decoded) == [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
        (5, b""),
        (6, b"!!"),
    ]


def test_query_digests_match_tiktoken(spark, corpus_dir, corpus_rows, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(row["text"])) for doc_id, row in corpus_rows.items()
    ]
    assert_rows(queries.token_digests(spark, corpus_dir), expected)
