"""Tests for PII pseudonymisation. All addresses, numbers, dates and keys are synthetic."""

import re
from datetime import date, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from graftwatch.llm import queries
from graftwatch.llm.feistel import permute
from graftwatch.llm.pseudonyms import pseudonymise, reidentify
from tests.llm.corpus import documents
from tests.support import assert_rows, collect_tuples

KEY = "made-up key"
PII_VALUES = {
    "email": [
        "jo.ann42@mail.example.com",
        "JO.ANN42@MAIL.EXAMPLE.COM",
        "a@b.de",
        "josé+x@example.org",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "3782 822463 10005",
    ],
    "phone": ["+1 (088) 555-0142", "088-555-0142", "+10885550142", "+49 30 23125000"],
    "ssn": ["078-05-1120", "665-99-9999", "667-01-0001", "899-45-6789"],
    "ip": ["192.0.2.17", "255.255.99.100", "10.010.0.9"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "date": ["2000-02-29", "29.02.2000", "02/29/2000", "1900-01-01", "2099-12-31"],
}
NON_PII_TEXT = (
    "4111111111111112, 256.1.1.1, 1.2.3.4.5, v1.2.3.4, 666-12-3456, 123-00-4567, 2023-02-29, 31.04.2020, "
    "DE88370400440532013000, Version 2.0. ab4111111111111111cd0 1700000000000 pages 100-2000 @home 3.14159"
)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def digits(text):
    return re.sub("[^0-9]", "", text)


def transform_texts(spark, texts, transform=pseudonymise, key=KEY):
    return [
        text
        for (text,) in collect_tuples(
            transform(documents(spark, enumerate(texts)), key), "text"
        )
    ]


@pytest.fixture(scope="module")
def pseudonym(spark):
    values = [value for examples in PII_VALUES.values() for value in examples]
    return dict(zip(values, transform_texts(spark, values)))


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonym):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonym.items()
    )


def test_pseudonyms_are_valid(pseudonym):
    pseudonyms_by_type = {
        pii_type: [pseudonym[value] for value in values]
        for pii_type, values in PII_VALUES.items()
    }
    for card in pseudonyms_by_type["card"]:
        assert (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(digits(card)[::-1])
            )
            % 10
            == 0
        )
    for iban in (text.replace(" ", "") for text in pseudonyms_by_type["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", ssn)
        for ssn in pseudonyms_by_type["ssn"]
    )
    assert all(map(IPv4Address, pseudonyms_by_type["ip"][:2]))


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert len({pseudonym[value].lower() for value in PII_VALUES["email"][:2]}) == 1
    assert len({digits(pseudonym[value]) for value in PII_VALUES["card"][:2]}) == 1
    assert (
        len({digits(pseudonym[value])[-10:] for value in PII_VALUES["phone"][:3]}) == 1
    )
    expected_date = date.fromisoformat(pseudonym["2000-02-29"])
    assert (pseudonym["29.02.2000"], pseudonym["02/29/2000"]) == (
        f"{expected_date:%d.%m.%Y}",
        f"{expected_date:%m/%d/%Y}",
    )


def test_pii_in_free_text_is_pseudonymised_and_reidentified(spark, pseudonym):
    values = list(pseudonym)
    groups = [
        (" ", values),
        (" ", values[::-1]),
        (".\nSee (", values),
        (", 😀 ", values * 20),
    ]
    texts = [separator.join(group) for separator, group in groups]
    pseudonymised = transform_texts(spark, [*texts, NON_PII_TEXT])
    assert pseudonymised == [
        *(separator.join(map(pseudonym.get, group)) for separator, group in groups),
        NON_PII_TEXT,
    ]
    assert transform_texts(spark, pseudonymised, reidentify) == [*texts, NON_PII_TEXT]


def test_different_key_produces_different_pseudonyms_without_collisions(
    spark, pseudonym
):
    pseudonymised = transform_texts(
        spark,
        [str(date(2000, 2, 29) + timedelta(days)) for days in range(500)],
        key="another made-up key",
    )
    assert pseudonymised[0] != pseudonym["2000-02-29"]
    assert (
        len(set(map(date.fromisoformat, pseudonymised))) == 500
        and len({text[:4] for text in pseudonymised}) > 150
    )


def test_permutation_is_single_cycle_over_domain(spark):
    digits_col = F.array(F.col("id") % 3, F.col("id") % 10, F.col("id") % 7)
    mapping_df = spark.range(210).select(
        digits_col, permute(digits_col, F.lit([3, 10, 7]), F.lit(KEY))
    )
    successors = {tuple(old): tuple(new) for old, new in mapping_df.collect()}
    visited = [(0, 0, 0)]
    for _ in range(210):
        visited.append(successors[visited[-1]])
    assert len(set(visited)) == 210 and visited[-1] == visited[0]


def test_edge_case_rows_are_unchanged(spark, odd_docs):
    docs = odd_docs.union(
        documents(
            spark,
            [(20, "1" * 300_000), (21, "a" * 300_000 + "@"), (22, "1." * 100_000)],
        )
    )
    assert_rows(pseudonymise(docs, KEY), collect_tuples(docs))
    assert_rows(pseudonymise(docs.limit(0), KEY), [])


def test_query_replaces_emails_phones_and_ips_without_udfs_or_shuffles(
    spark, corpus_dir, corpus_rows, capsys
):
    result = queries.pseudonymised_documents(spark, corpus_dir)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    for row in result.collect():
        original = corpus_rows[row.doc_id]["text"]
        pii_matches = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", original
        )
        assert row.n_replaced >= len(pii_matches) and not any(
            value in row.text for value in pii_matches
        )
        assert shape(row.text) == shape(original) and (row.text == original) == (
            row.n_replaced == 0
        )
