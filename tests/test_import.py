"""Test the import and refresh jobs on small exports. All patients and values are synthetic."""

import os
import re
import time
from datetime import date, timedelta

import pytest
from graftwatch.cli import main
from graftwatch.plans.dashboard.jobs import refresh_dashboard
from graftwatch.plans.dashboard.pages import page_cells, report_figures
from graftwatch.plans.followup.timelines import events
from graftwatch.plans.ingest import jobs
from graftwatch.plans.ingest.queries import renamed_field_matching
from graftwatch.plans.population.counts import cohort_counts
from graftwatch.sources.store import Run, read_results, get_result_set
from tests.support import (
    assert_rows,
    collect_tuples,
    write_files,
)

HEADER = "PatientID;Dokument;Container;Erfassungsdatum;Status;TxDate;Weight;Comment\n"
EXPORT_FILES = {
    "Niere/General_information.csv": HEADER
    + "P1;10;1;07.01.2024;2;30.11.2023;70;x\n"
    + "P2;11;1;06.01.2024;2;02.03.2023;NA;x\n"
    + "P3;12;1;06.01.2024;2;15.03.2023;081;x\n"
    + "P4;13;1;06.01.2024;-1;01.01.2023;64;x\n"
    + "P5;14;1;06.01.2024;offen;01.01.2023;64;x\n"
    + "P6;15\n",
    "Niere/General_information(E).csv": "Weight;TxDate;Status;Container;Dokument;patient_nr\n"
    + "1;1;2;9;10;P1\n"
    + "3;1;2;9;11;P2\n",
    "Niere/General_information(M).csv": "Feld;Pflichtfeld\nTxDate;Ja\nWeight;Ja\n",
    "Niere/_Recipient_Information.csv": "PatientID;Dokument;Container;Status;DateFU\nP1;20;10;1;01.02.2024\n",
    "Niere/_Recipient_Information(M).csv": "Feld;Pflichtfeld\nDateFU;Nein\n",
    "Niere/ParasiteComp.csv": "PatientID;Dokument;Status\nP1;30;2\n",
    "Niere/Personenvariablen.csv": "PatientID;Erfassungsdatum;Geschlecht\nP1;07.01.2024;w\n",
    "LabBio/Personenvariablen.csv": "PatientID;Geschlecht\nP1;m\n",
    "LabBio/BloodSample.csv": "PatientID;Dokument;Container;Status;ID_Probe;Probenart\n"
    + "P1;40;0;2;s1;1\n"
    + "P9;41;0;2;s2;1\n",
    "LabBio/BloodSample(C).csv": "Feld;Code;Bedeutung\nProbenart;1;Serum\n",
    "EntryStates.csv": "Nr;Beschreibung;Code;Bedeutung\n1;Zustand;1;filled\n2;Zustand;3;empty\n3;Status;1;draft\n",
}


def make_export_files(
    export_name: str, files: dict[str, str] = EXPORT_FILES
) -> dict[str, str]:
    return {f"{export_name}/{path}": text for path, text in files.items()}


def make_bundle_files(values: str, entries: str, metadata: str) -> dict[str, str]:
    return {
        "General_information.csv": "Patient;Dokument;Container;Status;A;B\n" + values,
        "General_information(E).csv": "Patient;Dokument;Container;Status;A\n" + entries,
        "General_information(M).csv": "Feld;Pflichtfeld\n" + metadata,
    }


def test_refresh_builds_all_reports_and_is_idempotent(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "in", make_export_files("20240107_HD"))
    result_dir = str(tmp_path / "out")
    expected = {
        "facts": 7,
        "person_attributes": 1,
        "enrolments": 3,
        "two_organ_patients": 0,
        "blood_samples": 1,
        "other_samples": 0,
        "visits_actual": 1,
        "visits_expected": 2,
        "followup_organs": 1,
        "fields_ok": 3,
        "fields_missing": 3,
    }
    for _ in range(2):
        assert_rows(
            refresh_dashboard(spark, input_dir, result_dir, date(2024, 6, 30)),
            expected.items(),
        )
    assert "0 patients are entered with two organs" in caplog.text
    assert "1 files were skipped" in caplog.text

    results = read_results(spark, result_dir)
    weights_df = results["import"]["facts"].filter("field_name = 'Weight'")
    assert_rows(
        weights_df.select("patient_id", "field_value", "entry_code", "entry_label"),
        [
            ("P1", "70", "1", "filled"),
            ("P2", None, "3", "empty"),
            ("P3", "081", None, None),
        ],
    )
    assert_rows(
        results["import"]["quarantine"].select("record_no", "reason"),
        [(5, "bad_status"), (6, "malformed")],
    )
    assert_rows(
        results["import"]["unusable_files"].select("file_path"),
        [("Niere/ParasiteComp.csv",)],
    )
    trend_df = results["population"]["enrolment_trend"]
    assert_rows(
        trend_df, [("HD", date(2023, 12, 31), 2, 2), ("HD", date(2024, 1, 7), 1, 3)]
    )
    by_field_df = results["completeness"]["by_field"].select(
        "field_name", "n_ok", "n_missing"
    )
    assert_rows(by_field_df, [("TxDate", 2, 1), ("Weight", 1, 2)])


def test_import_then_report_matches_refresh_and_prunes_partitions(
    spark, tmp_path, capsys
):
    input_dir = write_files(tmp_path / "in", make_export_files("20240107_HD"))
    refresh_dir = tmp_path / "a"
    stepwise_dir = tmp_path / "b"
    report_args = ["report", input_dir, str(stepwise_dir), "--cutoff", "2024-06-30"]
    assert main(report_args) == 1 and not stepwise_dir.exists()
    assert main(["import", input_dir, str(stepwise_dir)]) == main(report_args) == 0
    refresh_dashboard(spark, input_dir, str(refresh_dir), date(2024, 6, 30))
    for view in (report_figures, page_cells):
        assert_rows(
            view(spark, str(stepwise_dir)),
            collect_tuples(view(spark, str(refresh_dir))),
        )
    totals_df = page_cells(spark, str(stepwise_dir)).filter(
        "is_total AND column_name = 'total'"
    )
    assert_rows(
        totals_df.select("section", "amount", "report_date"),
        [(None, 3, "30.06.2024"), ("Blut", 1, "30.06.2024")],
    )

    facts_df = get_result_set(spark, str(stepwise_dir), jobs.IMPORT_SET).read("facts")
    for transform in (cohort_counts, events):
        capsys.readouterr()
        transform(facts_df.filter("export_date > '2024-01-01'")).explain("formatted")
        partition_filters = re.search("PartitionFilters: .*", capsys.readouterr().out)[
            0
        ]
        assert "section" in partition_filters and "export_date" in partition_filters


def test_refresh_writes_nothing_without_facts(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    metrics_df = refresh_dashboard(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(metrics_df.select("amount"), [(0,)] * 11)
    assert "nothing was written" in caplog.text
    assert not (tmp_path / "out").exists()


def test_resumed_import_loads_facts_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    result_dir = str(tmp_path / "out")

    def run_import(quiet_for: timedelta | None = None) -> list[str]:
        return jobs.import_new_exports(
            spark, str(input_dir), result_dir, outputs=("facts",), quiet_for=quiet_for
        )

    def fail_publish(run: Run) -> None:
        raise InterruptedError

    write_files(input_dir, make_export_files("first") | {"rejected/note.txt": ""})
    assert run_import(quiet_for=timedelta(hours=1)) == []
    for path in input_dir.rglob("*"):
        os.utime(path, (time.time() - 7200,) * 2)
    assert run_import(quiet_for=timedelta(hours=1)) == ["first", "rejected"]

    # Modify an already processed export to verify that it is not read again.
    write_files(input_dir, make_export_files("second") | make_export_files("rejected"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "publish", fail_publish)
        run_import()
    assert run_import() == ["second"]
    assert run_import() == []

    progress_df = jobs.get_import_progress(
        get_result_set(spark, result_dir, jobs.IMPORT_SET)
    )
    assert_rows(
        progress_df,
        [("first", True, 7, 3), ("second", True, 7, 3), ("rejected", False, 0, 0)],
    )


def test_detects_renamed_fields_in_cohort(spark, cohort_dir):
    mapping_df = renamed_field_matching(spark, cohort_dir).filter(
        "field_name <> common_name"
    )
    renames = set(
        collect_tuples(
            mapping_df.filter("lower(field_name) NOT LIKE 'patient%'"),
            "field_name",
            "common_name",
        )
    )
    assert renames == {("SZ_TxDate", "TxDate"), ("DateFU_Ambulanz", "DateFU")}


def test_command_line(spark, tmp_path, capsys):
    input_dir = write_files(tmp_path / "in", make_export_files("no date HD"))
    data_dir = str(tmp_path / "tables")
    assert main(["list"]) == 0
    assert "followup_report" in capsys.readouterr().out
    assert main(["check", input_dir]) == 0
    assert "no_date" in capsys.readouterr().out

    assert main(["land", input_dir, data_dir]) == 0
    scorecard_args = ["--cutoff", "2024-06-30", "--output", str(tmp_path / "scores")]
    assert main(["query", "center_scorecard", data_dir, *scorecard_args]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "scores")), [("HD", 3, 1, 50.0, 50.0, 1, 1)]
    )
    for expected_version in (2, 3):
        assert (
            main(
                [
                    "query",
                    "facts_upsert",
                    data_dir,
                    "--result-dir",
                    str(tmp_path / "kept"),
                ]
            )
            == 0
        )
        assert (
            get_result_set(spark, str(tmp_path / "kept"), "current_facts")
            .index()
            .version
            == expected_version
        )
    assert main(["refresh", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
