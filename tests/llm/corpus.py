"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

COLLIDING_COLUMNS = (
    "row",
    "key",
    "score",
    "size",
    "lot",
    "fingerprint",
    "text_hash",
    "ids",
    "draw",
    "count",
    "_salt",
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefgh", max_word_length: int = 4
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, max_word_length)))
        for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, plus columns that collide with operator columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = make_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )
    return docs.withColumns({name: F.lit("other") for name in COLLIDING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", ""),
    (4, "One", "en", "a"),
    (
        5,
        "Ärger ÄRGER ärger\u00a0x \x1c 😀\x00 İ it's 12\r\n\r\n#*$%&|<>\nsame line\nsame line",
        "de",
        "é",
    ),
    (6, random_text(6, 40), "en", "b"),
    (6, random_text(6, 40), "en", "b"),
    (6, random_text(7, 40), None, "b"),
    (None, random_text(8, 30), "en", None),
    (None, random_text(9, 30), "en", "a"),
    (-7, random_text(10, 30_000), "en", "a"),
]
