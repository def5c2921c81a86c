from datetime import date, timedelta
from pathlib import Path

import pytest

from graftwatch import Schedule
from graftwatch.plans.followup import adherence, visits
from graftwatch.plans.followup.jobs import save_followup, save_overdue_worklist
from graftwatch.plans.followup.timelines import events, build_timelines
from tests.support import assert_rows, facts, transplant, visit

CUTOFF = date(2024, 6, 30)


@pytest.fixture(scope="module")
def cohort(spark):
    return facts(
        spark,
        # Month 3 is clamped to 29 February. One visit is on a window's first day, the other a day too late.
        transplant("P1", "30.11.2023"),
        visit("P1", "01.02.2024"),
        visit("P1", "28.06.2024"),
        # The window ends on the cutoff date, and the visit is on its last day.
        transplant("P2", "02.03.2024"),
        visit("P2", "30.06.2024"),
        # The visit took place before it was due.
        transplant("P3", "15.03.2024"),
        visit("P3", "10.06.2024"),
        # No valid visits: documents with status 0 (created only) are excluded.
        transplant("P4", "01.01.2023"),
        visit("P4", "01.04.2023", status=0),
        transplant("P5", "unbekannt"),
        visit("P5", "01.04.2024"),
    )


def test_adherence_report(cohort):
    report_df = adherence.report(build_timelines(events(cohort)), CUTOFF)
    assert_rows(
        report_df.drop("center", "organ"),
        [(3, 3, 2, 150.0), (6, 0, 1, 0.0), (9, 0, 0, None), (12, 0, 0, None)],
    )


def test_custom_schedule_with_unvisited_patients(cohort):
    report_df = adherence.build_report_with_unvisited(
        build_timelines(events(cohort)), CUTOFF, Schedule((6,), tolerance_days=29)
    )
    assert_rows(report_df, [("HD", "Niere", 6, 1, 2, 1, 50.0)])


def test_visit_verdict_counts(cohort):
    verdict_counts_df = (
        visits.evaluate_visits(events(cohort), CUTOFF).groupBy("verdict").count()
    )
    assert_rows(
        verdict_counts_df, [("ok", 12), ("not done", 3), ("not needed", 1), (None, 8)]
    )


def test_visit_numbering_spans_organs_keeps_duplicates_and_sorts_nulls_last(spark):
    facts_df = facts(
        spark,
        transplant(None, "01.01.2023"),
        visit(None, "01.02.2023", organ="Herz"),
        visit(None, "01.03.2023"),
        visit(None, "1.3.23"),
        visit(None, None),
    )
    numbered_df = visits.number_visits(events(facts_df)).select(
        "visit_no", "visit_date"
    )
    assert_rows(numbered_df, [(2, date(2023, 3, 1)), (3, date(2023, 3, 1)), (4, None)])


def test_late_correction_does_not_change_earlier_snapshots(spark):
    first_export = date(2023, 6, 30)
    second_export = date(2023, 9, 30)
    facts_df = facts(
        spark,
        transplant("P1", "01.01.2023", export_date=first_export),
        visit("P1", "01.04.2023", export_date=first_export),
        transplant("P1", "01.11.2022", export_date=second_export),
        transplant("P1", "01.01.2000", export_date=None),
    )
    history_df = adherence.build_report_history(
        events(facts_df),
        [date(2023, 3, 31), first_export, second_export],
        Schedule((3,)),
    )
    assert_rows(
        history_df.select("as_of", "actual", "expected"),
        [(first_export, 1, 1), (second_export, 0, 1)],
    )


def test_cutoff_defaults_to_today(spark, tmp_path):
    five_months_ago = f"{date.today() - timedelta(days=150):%d.%m.%Y}"
    tables = save_followup(
        facts(spark, transplant("P1", five_months_ago), visit("P1", five_months_ago)),
        str(tmp_path),
    )
    assert_rows(
        tables.read("report").select("milestone", "expected"),
        [(3, 1), (6, 0), (9, 0), (12, 0)],
    )
    assert tables.read("series").count() == 8


@pytest.mark.parametrize("only", [transplant, visit])
def test_report_is_empty_with_only_one_event_type(spark, tmp_path, only):
    assert_rows(
        save_followup(facts(spark, only("P1", "01.01.2023")), str(tmp_path)).read(
            "report"
        ),
        [],
    )


def test_worklist_is_partitioned_by_center(spark, tmp_path):
    facts_df = facts(
        spark,
        transplant("P1", "01.01.2023"),
        transplant("P2", "01.01.2023", center=None),
    )
    (worklist_dir,) = save_overdue_worklist(facts_df, str(tmp_path), CUTOFF).folders(
        "worklist"
    )
    assert [
        spark.read.parquet(str(path)).count()
        for path in Path(worklist_dir).glob("for_center=*")
    ] == [4, 4]
