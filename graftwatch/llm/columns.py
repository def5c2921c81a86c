"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_held_out(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` documents as holdout by hashing ``doc_id``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(True)
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")
