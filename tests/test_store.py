from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graftwatch.scratch import get_shared_folder, stage, transient_scratch
from graftwatch.sources import store
from graftwatch.sources.snapshots import read_latest_snapshot, write_yearly_snapshots
from graftwatch.sources.store import TableSet
from graftwatch.sources.tables import read_facts
from tests.support import assert_rows, make_fact, facts, make_df


@pytest.fixture
def saved(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path / "new folder" / "set"))


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value string", rows)


def test_replace_keeps_previous_version_readable(spark, saved):
    previous_df = saved.replace(numbers=spark.range(2)).read("numbers")
    saved.replace(numbers=previous_df.filter("id > 0"))
    assert_rows(saved.read("numbers"), [(1,)])
    assert_rows(previous_df, [(0,), (1,)])
    assert len(saved.unused_folders()) == 1


def test_failed_run_rolls_back_without_orphan_files(spark, saved):
    saved.replace(a=spark.range(1), b=spark.range(1))
    with pytest.raises(PySparkException):
        saved.replace(
            a=spark.range(5),
            b=spark.range(1).filter(F.assert_true(F.col("id") < 0).isNull()),
        )
    assert saved.read("a").count() == 1
    assert saved.unused_folders() == []


def test_uncommitted_run_is_not_visible_to_readers(spark, saved):
    saved.replace(a=spark.range(1))
    saved.begin().append("a", spark.range(5))
    with saved.begin() as run:
        run.append("a", spark.range(2))
    assert saved.read("a").count() == 3
    assert len(saved.unused_folders()) == 1


def test_second_concurrent_commit_fails(spark, saved):
    stale_run = saved.begin()
    stale_run.replace("a", spark.range(5))
    saved.replace(a=spark.range(1))
    with pytest.raises(FileExistsError):
        stale_run.publish()
    assert saved.read("a").count() == 1


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, saved, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPSERT_PARTS", 3)
    batches = [
        [("a", "1"), ("a", "2"), (None, "1"), ("b", "1"), ("b", "1")],
        [("a", "3")],
        [(None, "4"), ("a", "5")],
    ]
    for batch in batches:
        with saved.begin() as run:
            run.upsert("t", make_key_value_df(spark, *batch), ["key"])
        assert max(map(len, saved.index().tables["t"].buckets.values())) < 3
    assert_rows(saved.read("t"), [("a", "5"), (None, "4"), ("b", "1"), ("b", "1")])


def test_inserts_preserve_existing_rows_across_compaction_and_between_upserts(
    spark, saved, monkeypatch
):
    monkeypatch.setattr(store, "MAX_UPSERT_PARTS", 3)
    for value in "12":
        with saved.begin() as run:
            run.upsert("t", make_key_value_df(spark, ("a", value)), ["key"])
    for _ in range(3):
        with saved.begin() as run:
            run.insert("t", make_key_value_df(spark, ("a", "3"), (None, "4")), ["key"])
        assert max(map(len, saved.index().tables["t"].buckets.values())) < 3
    assert_rows(saved.read("t"), [("a", "2"), *[("a", "3"), (None, "4")] * 3])
    with saved.begin() as run:
        run.upsert("t", make_key_value_df(spark, ("a", "5")), ["key"])
    assert_rows(saved.read("t"), [("a", "5"), *[(None, "4")] * 3])


def test_small_upserts_do_not_rewrite_base_files(spark, saved, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPSERT_PARTS", 9)
    with saved.begin() as run:
        run.upsert(
            "t",
            spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"),
            ["id"],
        )
    base_folders = set(saved.folders("t"))
    for i in range(40):
        with saved.begin() as run:
            run.upsert(
                "t",
                spark.range(i, i + 1, numPartitions=1).selectExpr(
                    "id", "'new' AS value"
                ),
                ["id"],
            )
    assert base_folders < set(saved.folders("t")) and len(saved.folders("t")) < 40
    assert_rows(
        saved.read("t").selectExpr("count(*)", "count_if(value = 'new')"),
        [(20_000, 40)],
    )


def test_partitioning_distinguishes_null_from_empty_string(spark, saved):
    rows = [("007", "x"), (None, "y"), ("", "z"), ("(none)", "w")]
    with saved.begin() as run:
        run.replace(
            "full", make_key_value_df(spark, *rows), folders={"for_key": F.col("key")}
        )
        run.replace(
            "empty", make_key_value_df(spark), folders={"for_key": F.col("key")}
        )
    assert_rows(saved.read("full"), rows)
    assert_rows(saved.read("empty"), [])
    partition_values = {
        folder.name.removeprefix("for_key=")
        for folder in Path(saved.folders("full")[0]).glob("for_key=*")
    }
    assert partition_values == {"007", "(none)", "(empty)", "((none))"}


def test_csv_output_matches_source_export_format(spark, saved):
    with saved.begin() as run:
        df = make_key_value_df(spark, ("HD", None), ("HD", ' ä;"b"')).coalesce(1)
        run.hand_out("list", df, folders={"for_key": F.col("key")})
    (file,) = Path(saved.folders("list")[0]).glob("for_key=HD/*.csv")
    assert file.read_text(encoding="utf-8") == 'key;value\nHD;NA\nHD;" ä;""b"""\n'


def test_saved_tables_can_be_queried_in_sql(spark, tmp_path):
    store.get_result_set(spark, str(tmp_path), "demo").replace(numbers=spark.range(4))
    store.register_results(spark, str(tmp_path))
    assert_rows(spark.sql("SELECT sum(id) FROM demo_numbers"), [(6,)])


def test_missing_table_error_includes_table_name(spark, saved, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table facts"):
        saved.read("facts")
    with pytest.raises(FileNotFoundError, match="form_facts does not exist"):
        read_facts(spark, str(tmp_path))


def test_latest_snapshot_ignores_unrelated_folders_and_uncommitted_snapshots(
    spark, tmp_path
):
    assert read_latest_snapshot(spark, str(tmp_path)) is None
    export_dates = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 12, 31), None]
    names = write_yearly_snapshots(
        facts(spark, *(make_fact(export_date=day) for day in export_dates)),
        str(tmp_path),
    )
    TableSet(spark, str(tmp_path / "zz_other")).replace(facts=spark.range(1))
    (tmp_path / "facts_2030").mkdir()

    latest_name, latest_df = read_latest_snapshot(spark, str(tmp_path))
    assert (names, latest_name, latest_df.count()) == (
        ["facts_2022", "facts_2023"],
        "facts_2023",
        2,
    )


def test_staged_tables_are_removed_from_shared_folder_on_context_exit(spark):
    shared_folder = get_shared_folder(spark)
    with transient_scratch():
        (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        scratch_folder = shared_folder / file.split("/")[-3]
        assert scratch_folder.exists()
    assert not scratch_folder.exists()
    assert shared_folder.exists()
