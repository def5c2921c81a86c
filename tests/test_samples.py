from datetime import date, datetime

from graftwatch.plans.followup.timelines import events
from graftwatch.plans.samples import register, timing, tubes
from graftwatch.sources.deliveries import union_samples
from graftwatch.sources.store import TableSet
from tests.support import assert_rows, facts, make_df, sample, visit


def stack_blood_samples(spark, *rows):
    return union_samples(
        make_df(spark, "blood_samples", rows), make_df(spark, "other_samples", [])
    )


def test_sample_is_counted_once_per_patient_organ(spark):
    samples_df = stack_blood_samples(
        spark,
        sample(file_id=1),
        sample(file_id=2),
        sample(id_sample="s2", patient_id="P2", type_code="9"),
        sample(id_sample="s3", patient_id="P2", status="1"),
        sample(id_sample="s4", patient_id="P9"),
    )
    types_df = make_df(
        spark,
        "kind string, type_code string, sample_type string",
        [("Blut", "1", "Serum")],
    )
    enrolments = [
        ("P1", "HD", "Niere"),
        ("P1", "HD", "Pankreas"),
        ("P2", "MHH", "Leber"),
    ]
    enrolments_df = make_df(
        spark, "patient_id string, center string, organ string", enrolments
    )

    assert (
        register.build_sample_register(samples_df, types_df, enrolments_df).count() == 5
    )
    marginals_df = register.compute_marginals(
        register.count_matched_samples(samples_df, types_df, enrolments_df)
    )
    assert_rows(
        marginals_df.drop("kind"),
        [
            ("Serum", "Zentrum", "HD", 2),
            ("Serum", "Organ", "Niere", 1),
            ("Serum", "Organ", "Pankreas", 1),
            ("keine Angabe", "Zentrum", "MHH", 1),
            ("keine Angabe", "Organ", "Leber", 1),
        ],
    )
    assert_rows(register.compute_totals(marginals_df), [("Blut", 3), ("Bio", 0)])


def test_nearest_visit_prefers_earlier_on_tie_and_is_null_outside_tolerance(spark):
    facts_df = facts(
        spark, visit("P1", "01.03.2023"), visit("P1", "11.03.2023", organ="Herz")
    )
    samples_df = stack_blood_samples(
        spark,
        *(
            sample(taken_on=day)
            for day in ("06.03.2023", "01.02.2023", "31.01.2023", "08.04.2023")
        ),
    )
    assert_rows(
        timing.match_nearest_visits(samples_df, events(facts_df)).select(
            "visit_date", "days_apart"
        ),
        [
            (date(2023, 3, 1), 5),
            (date(2023, 3, 1), -28),
            (None, None),
            (date(2023, 3, 11), 28),
        ],
    )


def test_merge_tubes_is_order_independent_and_idempotent(spark, tmp_path):
    files_df = make_df(
        spark,
        "export_files",
        [{"file_id": n, "arrived_at": datetime(2024, n, 1)} for n in (1, 2)],
    )
    samples_df = stack_blood_samples(
        spark,
        sample(file_id=1, id_sample="discarded"),
        sample(file_id=2, id_sample="discarded", status="-1"),
        sample(file_id=1, id_sample="corrected", status="1"),
        sample(file_id=2, id_sample="corrected", patient_id="P2"),
        sample(file_id=2, id_sample="corrected", patient_id=None),
    )
    store = TableSet(spark, str(tmp_path))
    for file_id in (2, 1, 1):
        tubes.merge_tubes(
            store,
            tubes.get_delivered_tubes(
                samples_df, files_df.filter(f"file_id = {file_id}")
            ),
        )
    assert_rows(tubes.current_tubes(store), [("Blut", "corrected", "P2", "1", 2, 2)])
