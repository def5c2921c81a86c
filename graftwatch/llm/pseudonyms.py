"""Format-preserving pseudonyms for the personal data in texts, in built-in functions and without a shuffle.

Each valid value is replaced by another valid value of its format, through a permutation that depends on a secret
key. Equal values therefore stay linked across documents and runs, different values stay apart, and no table of
the originals exists. Whoever has the key can undo it. A digest that is as good as the key is part of the query
plan, so plans and event logs need the same protection.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.feistel import bind_once, permute
from graftwatch.llm.identifiers import IdentifierFormat, standard_formats

# Every format needs one of these characters. Most texts have none, and skip the search.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] | None = None
) -> DataFrame:
    """The same rows and columns, with the personal data in ``text`` replaced.

    No value is replaced by itself. Candidates that fail their format's check, and all other text, stay as they
    are; so do null and empty texts. A text keeps its length, unless a day or month of one digit needs two. Ids
    and other columns play no part.
    """
    return docs.withColumn(
        "text", replace_identifiers(F.col("text"), key, formats)["text"]
    )


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] | None = None
) -> DataFrame:
    """Undo ``pseudonymise``. A day or month of one digit may come back with a leading zero."""
    return docs.withColumn(
        "text", replace_identifiers(F.col("text"), key, formats, backwards=True)["text"]
    )


def replace_identifiers(
    text: Column,
    key: str,
    formats: Sequence[IdentifierFormat] | None = None,
    backwards: bool = False,
) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of the values that were replaced in it, in their order."""
    if not key:
        raise ValueError("Pseudonyms need a key")
    formats = formats or standard_formats()
    any_format = "|".join(f"(?:{each.pattern})" for each in formats)
    secret = sha256(key.encode()).hexdigest()

    def assemble(replaced: Column) -> Column:
        return _result_struct(
            _interleave(F.split(text, any_format), replaced["text"]),
            F.array_compact(replaced["kind"]),
        )

    found = F.regexp_extract_all(text, F.lit(any_format), 0)
    replaced = F.transform(
        found,
        lambda candidate: _replace_candidate(candidate, formats, secret, backwards),
    )
    return F.when(
        text.rlike(_PREFILTER_PATTERN), bind_once(replaced, assemble)
    ).otherwise(_result_struct(text, F.array()))


def _replace_candidate(
    candidate: Column, formats: Sequence[IdentifierFormat], secret: str, backwards: bool
) -> Column:
    """A struct of the candidate's new ``text`` and its ``kind``, which is null if it is not valid."""

    def read(number: int, each: IdentifierFormat) -> Column:
        def value(parts: Column) -> Column:
            fields = F.struct(
                F.lit(number).alias("format"),
                F.lit(each.kind).alias("kind"),
                parts.alias("parts"),
                F.split(candidate, each.part).alias("gaps"),
                each.digits(parts).cast("array<long>").alias("digits"),
                each.radices(parts).alias("radices"),
            )
            return F.when(each.is_valid(parts), fields)

        parts = F.regexp_extract_all(candidate, F.lit(each.part), 0)
        return F.when(
            candidate.rlike(rf"\A(?:{each.pattern})\z"), bind_once(parts, value)
        )

    def write(value: Column, digits: Column) -> Column:
        parts = _coalesce_formats(
            formats,
            lambda n, each: F.when(
                value["format"] == n, each.written(value["parts"], digits)
            ),
        )
        return _interleave(value["gaps"], parts)

    def replaced(value: Column) -> Column:
        digits = permute(
            value["digits"],
            value["radices"],
            F.concat(F.lit(secret), value["kind"]),
            backwards,
        )
        new = F.when(value.isNull(), candidate).otherwise(
            bind_once(digits, lambda permuted: write(value, permuted))
        )
        return F.struct(new.alias("text"), value["kind"].alias("kind"))

    return bind_once(_coalesce_formats(formats, read), replaced)


def _coalesce_formats(
    formats: Sequence[IdentifierFormat],
    attempt: Callable[[int, IdentifierFormat], Column],
) -> Column:
    return F.coalesce(*(attempt(number, each) for number, each in enumerate(formats)))


def _interleave(gaps: Column, parts: Column) -> Column:
    """Put a text together again. There is one more gap than there are parts."""
    return F.array_join(
        F.zip_with(gaps, parts, lambda gap, part: F.concat_ws("", gap, part)), ""
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    return F.struct(text.alias("text"), kinds.cast("array<string>").alias("kinds"))
