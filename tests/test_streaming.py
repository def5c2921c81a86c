"""Tests for streaming jobs with out-of-order batches and a query restart after each batch."""

import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from graftwatch.definitions import load_sql_definition
from graftwatch.plans.samples.register import build_patient_roster, get_sample_types
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.store import Run, TableSet
from graftwatch.sources.tables import read_facts
from graftwatch.streaming import monitors
from graftwatch.streaming.imports import build_streaming_import
from graftwatch.streaming.live_table import STATE_SETTINGS, read_feed
from tests.support import assert_matches_sql, assert_rows, make_df, transplant, visit


class StreamFeeder:
    def __init__(self, spark, folder: Path, table: str) -> None:
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table)

    def deliver(self, *rows: dict) -> None:
        make_df(self.spark, self.table, rows).write.parquet(
            str(self.folder / uuid4().hex)
        )

    def deliver_half(self, data_dir: str, half: int) -> None:
        arrow_table = pq.read_table(f"{data_dir}/{self.table}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        pq.write_table(
            arrow_table.take(shuffled_indices[half::2]), self.folder / f"{half}.parquet"
        )


@pytest.fixture
def saved(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path / "saved"))


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (monitors.enrolment_counts, "form_facts", "weekly_entries"),
        (monitors.completeness_windows, "form_facts", "completeness_windows"),
        (monitors.followup_status, "form_facts", "followup_status"),
        (monitors.document_status, "form_facts", "document_status"),
        (monitors.upload_sessions, "export_files", "upload_sessions"),
    ],
)
def test_stream_result_matches_sql_definition(
    spark, rough_dir, tmp_path, saved, job, table, definition
):
    feeder = StreamFeeder(spark, tmp_path, table)
    for half in (0, 1):
        feeder.deliver_half(rough_dir, half)
        live_table = job(feeder.stream, saved)
        live_table.catch_up()
    assert_matches_sql(live_table.read(), load_sql_definition(definition), rough_dir)
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_streaming_import_writes_each_record_once(spark, rough_dir, tmp_path, saved):
    feeder = StreamFeeder(spark, tmp_path, "export_records")
    live_table = build_streaming_import(
        feeder.stream, LandedTables(spark, rough_dir), saved
    )
    for half in (0, 1):
        feeder.deliver_half(rough_dir, half)
        live_table.catch_up()
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        *saved.folders("records")
    )
    assert written_df.count() == saved.read("records").count() > 0


def test_inventory_replay_is_idempotent_after_post_commit_crash(
    spark, rough_dir, tmp_path, saved, monkeypatch
):
    blood = StreamFeeder(spark, tmp_path, "blood_samples")
    other = StreamFeeder(spark, tmp_path, "other_samples")
    types_df = get_sample_types(LandedTables(spark, rough_dir))
    roster_df = build_patient_roster(read_facts(spark, rough_dir))
    live_table = monitors.sample_inventory(
        blood.stream, other.stream, types_df, roster_df, saved
    )
    original_publish = Run.publish

    def fail_after_publish(run: Run) -> None:
        original_publish(run)
        raise InterruptedError

    for feeder in (blood, other):
        feeder.deliver_half(rough_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "publish", fail_after_publish)
        live_table.catch_up()
    for feeder in (blood, other):
        feeder.deliver_half(rough_dir, 1)
    live_table.catch_up()
    assert_matches_sql(
        live_table.read(), load_sql_definition("sample_inventory"), rough_dir
    )


def test_followup_status_handles_out_of_order_dates(spark, tmp_path, saved):
    feeder = StreamFeeder(spark, tmp_path, "form_facts")
    live_table = monitors.followup_status(feeder.stream, saved)
    for row, expected_status in [
        (visit("P1", "01.07.2023"), (None, None, None)),
        (transplant("P1", "01.04.2023"), (date(2023, 4, 1), True, False)),
        (transplant("P1", "01.01.2023"), (date(2023, 1, 1), False, True)),
    ]:
        feeder.deliver(row)
        live_table.catch_up()
        assert_rows(
            live_table.read().select("tx_date", "on_time_3", "on_time_6"),
            [expected_status],
        )


def test_running_stream_deduplicates_forms_across_consecutive_batches(
    spark, tmp_path, saved
):
    feeder = StreamFeeder(spark, tmp_path, "form_facts")
    for patient in ("P1", "P1", "P2"):
        feeder.deliver(transplant(patient, "01.01.2023"))
    live_table = monitors.enrolment_counts(
        read_feed(spark, str(feeder.folder), "form_facts", max_batch_bytes=1), saved
    )
    query = live_table.follow("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert saved.index().batch_id == 2
    assert_rows(live_table.read(), [("HD", "Niere", date(2024, 1, 7), 2)])


def test_deduplicates_forms_across_batches_with_same_timestamp(
    spark, tmp_path, saved, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path, "form_facts")
    live_table = monitors.enrolment_counts(feeder.stream, saved)
    feeder.deliver(transplant("P1", "01.01.2023"))
    live_table.catch_up()

    def fail_before_publish(run: Run) -> None:
        raise InterruptedError

    feeder.deliver(transplant("P1", "01.01.2023"), transplant("P2", "01.01.2023"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "publish", fail_before_publish)
        live_table.catch_up()
    # The uncommitted batch is replayed with its offset log timestamp, so set that to the first batch's timestamp.
    first_log, second_log = (
        saved.location / f"_progress/offsets/{batch_id}" for batch_id in (0, 1)
    )
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    backdated_text = timestamp_pattern.sub(
        timestamp_pattern.search(first_log.read_text())[0], second_log.read_text()
    )
    Path(second_log.path).unlink()
    second_log.create_text(backdated_text)
    live_table.catch_up()
    assert_rows(live_table.read(), [("HD", "Niere", date(2024, 1, 7), 2)])


def test_late_file_merges_sessions_at_exact_gap_boundary(spark, tmp_path, saved):
    start = datetime(2018, 11, 3, 23, 30)
    hour = timedelta(hours=1)
    after_gap = start + 3 * hour + timedelta(microseconds=1)
    feeder = StreamFeeder(spark, tmp_path, "export_files")
    live_table = monitors.upload_sessions(feeder.stream, saved)
    for arrival_times in ([start, start + 2 * hour, after_gap], [start + hour]):
        feeder.deliver(
            *(
                {"export_dir": "e", "arrived_at": arrived_at}
                for arrived_at in arrival_times
            )
        )
        live_table.catch_up()
    assert_rows(
        live_table.read(),
        [("e", start, start + 2 * hour, 3, 3), ("e", after_gap, after_gap, 1, 1)],
    )
