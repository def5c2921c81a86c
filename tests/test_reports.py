"""Test reports on small synthetic inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from graftwatch.plans.completeness import documents, rates
from graftwatch.plans.followup import pages, visits
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.history.versions import compute_delivery_lag
from graftwatch.plans.infections import outcomes
from graftwatch.plans.ingest.persons import build_person_profiles
from graftwatch.plans.population import counts, recruitment
from graftwatch.plans.quality.drift import compute_value_drift
from graftwatch.plans.quality.enrolment_forms import find_shared_patient_ids
from graftwatch.plans.quality.queries import followup_after_repair
from graftwatch.plans.quality.values import find_mandatory_flag_conflicts
from graftwatch.sources.tables import write_table
from graftwatch.study import Schedule
from tests.support import (
    VISITS_PATH,
    assert_rows,
    make_fact,
    facts,
    make_df,
    transplant,
    collect_tuples,
    visit,
)

MARCH, JUNE = date(2024, 3, 31), date(2024, 6, 30)
ENROLMENT_FORM = "General_information"
VIRAL = "Vir_Viral_complications"


def gap(**overrides) -> dict:
    return make_fact(entry_code="3", **overrides)


def test_scorecard_normalizes_center_scores_per_organ(spark):
    rows = [
        ("HD", "Herz", 50.0),
        ("KUM", "Herz", 75.0),
        (None, "Herz", 150.0),
        ("MRI", "Herz", None),
    ]
    report_df = make_df(
        spark,
        "center string, organ string, performance double",
        [*rows, ("HD", None, 9.0)],
    )
    scorecard_df = pages.build_scorecard(
        report_df.selectExpr("*", "3 AS milestone", "1 AS actual", "2 AS expected"),
        Schedule((3,)),
    )
    assert_rows(
        scorecard_df.select("center", "score_3"),
        [("HD", 0), ("KUM", 0.25), (None, 1), ("MRI", None), ("HD", None)],
    )


def test_upcoming_milestones_at_window_boundaries(spark):
    tx_dates = {
        "closed": "02.03.2024",
        "last day": "03.03.2024",
        "opens": "25.05.2024",
        "later": "26.05.2024",
    }
    rows = [transplant(*args) for args in tx_dates.items()]
    rows += [transplant("seen", "01.04.2024"), visit("seen", "03.06.2024")]
    upcoming_df = visits.find_upcoming_milestones(
        build_timelines(events(facts(spark, *rows))), JUNE
    )
    assert_rows(
        upcoming_df.select("patient_id", "milestone", "days_left"),
        [("last day", 3, 1), ("opens", 3, 84)],
    )


def test_missing_matrix_merges_form_aliases_and_distinguishes_zero_from_no_data(spark):
    rows = [
        gap(file_path="a/ParasiteComp.csv"),
        make_fact(file_path="Par_Parasite_complications.csv"),
    ]
    rows += [
        make_fact(center="KUM"),
        make_fact(center=None, entry_code=None),
        make_fact(center="Elsewhere"),
        gap(status=1),
    ]
    assert_rows(
        rates.missing_matrix(facts(spark, *rows)).select(
            "form", "hd", "kum", "unknown_center"
        ),
        [
            ("Par_Parasite_complications", 50.0, None, None),
            (ENROLMENT_FORM, None, 0.0, 50.0),
        ],
    )


def test_worklist_contains_only_fields_that_are_still_missing(spark):
    rows = [
        gap(),
        make_fact(export_date=JUNE),
        gap(document_id="2"),
        gap(document_id="2", export_date=JUNE, status=1),
    ]
    rows += [
        *(gap(document_id=None, field_name=name) for name in "aaBC"),
        make_fact(document_id=None, field_name="C"),
    ]
    assert_rows(
        documents.find_incomplete_documents(facts(spark, *rows)),
        [("P1", "HD", "Niere", None, MARCH, 3, 2, "B|a")],
    )


def test_field_pairs_count_documents_with_both_fields(spark):
    document_codes = ["331", "31", "11", "11", "3"]
    rows = [
        make_fact(document_id=str(i), field_name=name, entry_code=code)
        for i, codes in enumerate(document_codes)
        for name, code in zip("ABC", codes)
    ]
    assert_rows(
        documents.missing_field_pairs(facts(spark, *rows, *rows)).drop("form"),
        [
            ("A", "B", 4, 2, 1, 1, 2.0),
            ("A", "C", 1, 1, 0, 0, None),
            ("B", "C", 1, 1, 0, 0, None),
        ],
    )


def test_top_missing_fields_break_ties_by_name_and_compare_with_other_centers(spark):
    rows = [
        *(gap(field_name=name) for name in "CCBA"),
        make_fact(field_name="A"),
        make_fact(field_name="A", center=None),
    ]
    top_fields_df = rates.find_top_missing_fields(facts(spark, *rows), top=2).drop(
        "form"
    )
    assert_rows(
        top_fields_df, [("HD", 1, "C", 2, 100.0, None), ("HD", 2, "A", 1, 50.0, 0.0)]
    )


def test_trend_windows_use_calendar_months_not_row_offsets(spark):
    rows = [
        gap(recorded_on="31.12.2023"),
        make_fact(recorded_on="1.1.2024 9:00"),
        gap(recorded_on="1.3.2024"),
    ]
    trend_df = rates.compute_completeness_trend(
        facts(spark, *rows, gap(recorded_on="30.02.2024"))
    )
    assert_rows(
        trend_df.select("month_start", "previous_pct", "rolling_pct"),
        [
            (date(2023, 12, 1), None, 100.0),
            (date(2024, 1, 1), 100.0, 50.0),
            (date(2024, 3, 1), None, 50.0),
        ],
    )


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(spark):
    weeks = [date(2024, 1, 7) + timedelta(weeks=i) for i in range(6)]
    entry_dates = [week for week, n in zip(weeks, [4, 3, 2, 9]) for _ in range(n)]
    rows = [
        make_fact(patient_id=str(i), recorded_on=f"{day:%d.%m.%Y}")
        for i, day in enumerate(entry_dates)
    ]
    weekly_counts_df = recruitment.count_weekly_enrolments(facts(spark, *rows))
    forecast_df = recruitment.forecast_enrolments(
        weekly_counts_df, weeks[2], weeks_fitted=3, weeks_ahead=3
    )
    actual = collect_tuples(
        forecast_df.orderBy("week_start"), "slope", "forecast_new", "forecast_total"
    )
    assert actual == [
        pytest.approx(row) for row in [(-1, 1, 10), (-1, 0, 10), (-1, 0, 10)]
    ]


def test_coverage_lists_every_form_for_enrolled_patients_only(spark):
    rows = [
        make_fact(),
        make_fact(patient_id=None, status=0),
        visit(None, "", status=1),
        visit("never enrolled", ""),
    ]
    coverage = {
        form: metrics
        for _, _, form, *metrics in collect_tuples(
            counts.form_coverage(facts(spark, *rows))
        )
    }
    assert len(coverage) == 12 and coverage[VIRAL] == [2, 0, 0, 0.0]
    assert (coverage[ENROLMENT_FORM], coverage["Recipient_Information"]) == (
        [2, 2, 1, 100.0],
        [2, 1, 0, 50.0],
    )


def test_person_profile_uses_latest_non_null_value(spark):
    sex_rows = [
        ("P1", "m", MARCH),
        ("P1", "w", MARCH),
        ("P1", None, JUNE),
        ("P1", "x", None),
        ("P2", None, JUNE),
    ]
    attributes_df = make_df(
        spark,
        "patient_id string, field_value string, export_date date",
        [*sex_rows, (None, "m", JUNE)],
    )
    profiles_df = build_person_profiles(
        attributes_df.selectExpr("*", "'Geschlecht' AS field_name"),
        facts(spark, make_fact()),
    )
    assert_rows(
        profiles_df.select("patient_id", "sex", "in_cohort"),
        [("P1", "w", True), ("P2", None, False)],
    )


def test_document_counts_as_late_once_and_only_above_threshold(spark):
    entry_dates = {"1": "21.03.2024", "2": "20.03.2024", "3": "?"}
    rows = [
        make_fact(document_id=document_id, recorded_on=day)
        for document_id, day in entry_dates.items()
    ]
    lag_df = compute_delivery_lag(
        facts(spark, *rows, rows[0] | {"export_date": JUNE}), late_after_days=10
    )
    assert_rows(lag_df, [("HD", MARCH, 3, 1, 10.5, 11)])


def test_flag_conflict_requires_mandatory_field_in_final_document_of_same_form(spark):
    rows = [
        make_fact(),
        make_fact(),
        gap(center=None, mandatory="ja"),
        make_fact(center=None, mandatory="ja"),
    ]
    rows += [
        gap(file_path=VISITS_PATH, mandatory="Nein"),
        make_fact(file_path=VISITS_PATH, status=1),
    ]
    assert_rows(
        find_mandatory_flag_conflicts(facts(spark, *rows)),
        [(ENROLMENT_FORM, "Weight", None, "ja", 2, 1, 2)],
    )


def test_shared_id_detection_ignores_implausible_values(spark):
    birth_years = [
        ("P1", "1950"),
        ("P1", "1961"),
        ("P2", "1950"),
        ("P2", "1950,0"),
        ("P2", "195"),
        (None, "1950"),
    ]
    rows = [
        make_fact(patient_id=patient_id, field_name="BirthYear", field_value=year)
        for patient_id, year in birth_years
    ]
    assert_rows(
        find_shared_patient_ids(facts(spark, *rows)), [("P1", 1, 0, 2, 1950, 1961)]
    )


def test_repaired_visit_adds_patient_to_report(spark, tmp_path):
    # The first visit date deliberately uses the wrong format.
    rows = [
        visit(*args, recorded_on="05.04.2023")
        for args in [("P1", "2023-04-01"), ("P2", "1.2.2023")]
    ]
    rows += [
        transplant(patient_id, "01.01.2023", recorded_on="05.01.2023")
        for patient_id in ("P1", "P2")
    ]
    write_table(facts(spark, *rows), str(tmp_path), "form_facts")
    report_df = followup_after_repair(spark, str(tmp_path)).filter("milestone = 3")
    assert_rows(
        report_df.select("actual", "expected", "actual_before", "expected_before"),
        [(1, 2, 0, 1)],
    )


def test_infections_are_counted_per_period_from_latest_version(spark):
    def make_infection(patient_id: str, onset_date: str, **overrides) -> dict:
        onset_fact = make_fact(
            patient_id=patient_id,
            document_id=onset_date,
            file_path=f"{VIRAL}.csv",
            field_name="OnsetDate",
        )
        return onset_fact | {"field_value": onset_date} | overrides

    rows = [
        *(transplant(patient_id, "01.01.2023") for patient_id in "ABC"),
        transplant("D", "01.01.1900"),
    ]
    rows += [visit("A", "10.02.2023"), visit("B", "31.01.2023")]
    rows += [
        make_infection("A", day)
        for day in ("31.01.2023", "31.1.23", "01.02.2023", "11.02.2023")
    ]
    rows += [
        make_infection("B", "05.01.2023"),
        make_infection("B", "05.01.2023", export_date=JUNE, field_name="Comment"),
    ]
    observations_df = outcomes.build_infection_observations(facts(spark, *rows), JUNE)

    viral_df = (
        outcomes.compute_incidence(observations_df)
        .filter(f"form = '{VIRAL}'")
        .drop("center", "organ", "form")
    )
    assert_rows(viral_df, [(0, 3, 63, 1, 1000 / 63), (31, 1, 10, 1, 100.0)])
    curve = collect_tuples(
        outcomes.compute_infection_free_survival(observations_df)
        .drop("organ")
        .orderBy("day_no")
    )
    assert curve == [
        (0, 3, 0, 1, 1.0, 0.0),
        pytest.approx((30, 2, 1, 1, 0.5, 0.5 * 0.5**0.5)),
    ]


def test_drift_compares_delivery_with_baseline_for_same_center_and_form(spark):
    def make_weight_facts(*values: str) -> list[dict]:
        return [
            make_fact(document_id=str(i), field_value=value)
            for i, value in enumerate(values)
        ]

    delivery_df = facts(
        spark,
        *make_weight_facts("3", "5", "n. b."),
        *make_weight_facts("3,0"),
        make_fact(file_path=VISITS_PATH),
    )
    baseline_df = facts(
        spark, *make_weight_facts("1", "2", "3", "4"), make_fact(center="KUM")
    )
    metadata_df = make_df(
        spark, "field_metadata", [{"field_name": "Weight", "field_type": "Zahl"}]
    )
    drift = [
        row[4:]
        for row in collect_tuples(
            compute_value_drift(delivery_df, baseline_df, metadata_df).orderBy("form")
        )
    ]
    assert drift[0] == pytest.approx((2, 4, 3, 2, 0.5, 0.5 * (8 / 6) ** 0.5))
    assert drift[1:] == [(1, 0, 70.0, None, None, None)]
