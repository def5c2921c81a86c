"""Tests for the memory usage, file count and shuffle volume of table writes."""

from datetime import date, timedelta
from functools import partial

from graftwatch.plans.history import jobs
from graftwatch.plans.ingest.jobs import bootstrap_from_archive
from graftwatch.session import (
    STORED_BYTES_PER_PARTITION,
    TASK_BYTES,
    run_concurrently,
    get_shuffle_partitions,
    shuffles_sized_for,
    small_tasks,
)
from graftwatch.sources import store
from graftwatch.sources.snapshots import write_yearly_snapshots
from graftwatch.sources.store import TableSet
from graftwatch.writing import MAX_OPEN_FILES, write_partitioned
from tests.support import (
    assert_rows,
    make_fact,
    facts,
    session_settings,
    stage_metrics,
    collect_tuples,
    get_write_stage_memory,
)


def test_snapshots_are_written_without_sorting(spark, tmp_path):
    facts_df = facts(
        spark, *(make_fact(export_date=date(2020 + i % 4, 1, 1)) for i in range(100))
    )
    with stage_metrics(spark) as stages:
        assert len(write_yearly_snapshots(facts_df, str(tmp_path))) == 4
    assert get_write_stage_memory(stages) == 0


def test_concurrent_partitioned_writes_preserve_rows_and_session_config(
    spark, tmp_path
):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"int(id % {MAX_OPEN_FILES + 5}) AS folder"
    )
    paths = [str(tmp_path / name) for name in "abc"]
    run_concurrently(
        spark, *(partial(write_partitioned, df, path, "folder") for path in paths)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    for path in paths:
        assert_rows(spark.read.parquet(path), collect_tuples(df))


def test_archive_bootstrap_writes_partitions_without_sorting(spark, tmp_path):
    export_dates = [date(2024, 1, 1) + timedelta(i % 5) for i in range(100)]
    archive_df = facts(
        spark, *(make_fact(export_date=day) for day in export_dates)
    ).repartition(4)
    with stage_metrics(spark) as stages:
        written_df = bootstrap_from_archive(archive_df, str(tmp_path)).read("facts")
    assert (get_write_stage_memory(stages), len(written_df.inputFiles())) == (0, 5)
    assert_rows(written_df.select(*archive_df.columns), collect_tuples(archive_df))


def test_merge_history_does_not_shuffle_unchanged_documents(
    spark, tmp_path, no_broadcast
):
    table_set = TableSet(spark, str(tmp_path))
    doc_ids = [None, *map(str, range(4999))]
    jobs.merge_history(
        table_set, facts(spark, *(make_fact(document_id=doc_id) for doc_id in doc_ids))
    )
    updates_df = facts(
        spark,
        *(
            make_fact(
                document_id=doc_id, field_value="71", export_date=date(2025, 1, 1)
            )
            for doc_id in doc_ids[:20]
        ),
    )
    with stage_metrics(spark) as stages:
        history_df = jobs.merge_history(table_set, updates_df)
        expected_counts = [(1, None, 4980), (1, date(2025, 1, 1), 20), (2, None, 20)]
        assert_rows(
            history_df.groupBy("version_no", "valid_to").count(), expected_counts
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(doc_ids) / 2


def test_large_tables_get_more_shuffle_partitions(spark):
    original_partitions = get_shuffle_partitions(spark)
    df = spark.range(250 * STORED_BYTES_PER_PARTITION // 8)
    with shuffles_sized_for(df.join(df, "id")):
        assert get_shuffle_partitions(spark) == 500
    assert get_shuffle_partitions(spark) == original_partitions


def test_small_tasks_preserves_smaller_configured_partition_size(spark):
    size_settings = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, size_settings):
        with small_tasks(spark):
            assert [int(spark.conf.get(key)) for key in size_settings] == [
                TASK_BYTES,
                1024,
            ]
        assert {key: spark.conf.get(key) for key in size_settings} == size_settings


def test_storing_and_merging_many_facts_shuffles_them_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "SMALL_CHANGE_BYTES", 0)
    rows = [
        make_fact(center=center, document_id=str(i))
        for center in ("HD", None)
        for i in range(1000)
    ]
    updated_rows = [row | {"export_date": date(2025, 1, 1)} for row in rows[:10]]
    with stage_metrics(spark) as stages:
        table_set = jobs.store_facts(
            TableSet(spark, str(tmp_path)), facts(spark, *rows)
        )
        merged_df = jobs.merge_facts(
            table_set, facts(spark, *updated_rows, *updated_rows)
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(rows)
    assert_rows(merged_df, collect_tuples(facts(spark, *updated_rows, *rows[10:])))
