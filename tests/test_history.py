from datetime import date

import pytest

from graftwatch.model import DOCUMENT_KEY
from graftwatch.plans.history import jobs
from graftwatch.plans.history.versions import count_delivery_changes
from graftwatch.sources.store import TableSet
from tests.support import assert_rows, make_fact, facts

MARCH = date(2024, 3, 31)
JUNE = date(2024, 6, 30)
SEPTEMBER = date(2024, 9, 30)


@pytest.fixture
def saved(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path))


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_facts_is_order_independent_and_idempotent(spark, saved, order):
    undated_fact = make_fact(document_id=None, export_date=None)
    saved.replace(
        facts=facts(
            spark,
            make_fact(),
            make_fact(field_name="Dropped"),
            undated_fact,
            undated_fact,
        )
    )
    deliveries = [
        facts(
            spark,
            make_fact(field_value="71", export_date=JUNE),
            undated_fact | {"field_value": "5"},
        ),
        facts(
            spark,
            make_fact(field_value="72", export_date=SEPTEMBER),
            make_fact(field_value="73", export_date=SEPTEMBER),
        ),
    ]
    for i in order:
        jobs.merge_facts(saved, deliveries[i])
    values_df = saved.read("facts").select("document_id", "field_value")
    assert_rows(values_df, [("1", "72"), ("1", "73"), (None, "70"), (None, "5")])


def test_late_delivery_is_inserted_between_existing_versions(spark, saved):
    on_time_df = facts(
        spark,
        make_fact(export_date=MARCH),
        make_fact(export_date=SEPTEMBER),
        make_fact(field_name="Height"),
    )
    jobs.merge_history(saved, on_time_df)
    for _ in range(2):
        history_df = jobs.merge_history(
            saved, facts(spark, make_fact(export_date=JUNE, field_value=None))
        )
        assert_rows(
            history_df.select(
                "field_name", "version_no", "field_value", "valid_from", "valid_to"
            ),
            [
                ("Weight", 1, "70", MARCH, JUNE),
                ("Weight", 2, None, JUNE, SEPTEMBER),
                ("Weight", 3, "70", SEPTEMBER, None),
                ("Height", 1, "70", MARCH, None),
            ],
        )


def test_purge_is_idempotent(spark, saved):
    saved.replace(
        facts=facts(
            spark,
            make_fact(center=None),
            make_fact(center=None),
            make_fact(),
            make_fact(),
        )
    )
    purge_keys_df = facts(
        spark, make_fact(center=None), make_fact(document_id="absent")
    ).select(*DOCUMENT_KEY)
    expected_log = [("P1", None, "Niere", "1", 2)]
    assert_rows(jobs.purge_documents(saved, purge_keys_df), expected_log)
    assert_rows(jobs.purge_documents(saved, purge_keys_df), [])
    assert_rows(saved.read("deletion_log"), expected_log)
    assert_rows(saved.read("facts").select("center"), [("HD",), ("HD",)])


def test_purge_and_merge_rewrite_only_affected_buckets(spark, saved):
    rows = [
        make_fact(center=center, document_id=str(i))
        for center in ("HD", "KUM")
        for i in range(30)
    ]
    jobs.merge_facts(jobs.store_facts(saved, facts(spark, *rows)), facts(spark))
    dirs_before = set(saved.folders("facts"))
    assert (
        len(dirs_before) == 8
        and len(
            saved.begin().read_around("facts", facts(spark, make_fact())).inputFiles()
        )
        == 1
    )

    jobs.purge_documents(saved, facts(spark, make_fact()).select(*DOCUMENT_KEY))
    merged_df = jobs.merge_facts(
        saved, facts(spark, make_fact(center="KUM", export_date=JUNE))
    )
    dirs_after = set(saved.folders("facts"))
    assert (
        len(dirs_before - dirs_after),
        len(dirs_after - dirs_before),
        merged_df.count(),
    ) == (1, 2, 59)


def test_value_moved_to_another_column_counts_as_change(spark):
    versions_df = facts(
        spark,
        make_fact(export_date=MARCH, field_value="1", entry_code=None),
        *[make_fact(export_date=JUNE, field_value=None, entry_code="1")] * 2,
        make_fact(export_date=SEPTEMBER, field_value=None, entry_code="1"),
    )
    changes_df = count_delivery_changes(versions_df).select(
        "export_date", "n_new", "n_changed", "n_unchanged"
    )
    assert_rows(changes_df, [(MARCH, 1, 0, 0), (JUNE, 0, 1, 0), (SEPTEMBER, 0, 0, 1)])
