import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from graftwatch.definitions import load_sql_definition
from graftwatch.plans.followup.timelines import events
from graftwatch.plans.population.queries import approx_patient_counts
from graftwatch.plans.quality import queries
from graftwatch.plans.quality.date_repair import (
    propose_date_repairs,
    apply_date_repairs,
)
from graftwatch.plans.quality.dates import (
    ConflictingDatesError,
    find_transplant_date_conflicts,
)
from graftwatch.plans.quality.outliers import find_numeric_outliers
from tests.support import (
    assert_rows,
    make_fact,
    facts,
    make_df,
    run_sql,
    transplant,
    collect_tuples,
    visit,
)


def test_strict_mode_raises_on_conflicting_dates_but_not_format_differences(spark):
    format_variants = [
        transplant("P1", "01.02.2023"),
        transplant("P1", "1/2/23"),
        transplant("P1", "?"),
    ]
    assert find_transplant_date_conflicts(
        events(facts(spark, *format_variants)), strict=True
    ).isEmpty()
    with pytest.raises(ConflictingDatesError):
        find_transplant_date_conflicts(
            events(facts(spark, *format_variants, transplant("P1", "02.02.2023"))),
            strict=True,
        )


def test_value_exactly_on_iqr_fence_is_not_an_outlier(spark):
    # Quartiles of 1.1 and 1.2 give IQR fences of 0.8 and 1.5. Floating-point arithmetic computes neither exactly.
    values = (
        ["1,1"] * 8
        + ["1.2"] * 8
        + ["0,8", "1.5", "0,79", "1.5000000000000001", "9" * 40, "n. b."]
    )
    weights_df = facts(
        spark,
        *(
            make_fact(document_id=str(i), field_value=value)
            for i, value in enumerate(values)
        ),
    )
    metadata_df = make_df(
        spark, "field_metadata", [{"field_name": "Weight", "field_type": "Zahl"}] * 2
    )
    assert_rows(
        find_numeric_outliers(weights_df.union(weights_df), metadata_df).select(
            "field_value", "q1", "q3", "side"
        ),
        [
            ("0,79", 1.1, 1.2, "low"),
            ("1.5000000000000001", 1.1, 1.2, "high"),
            ("9" * 40, 1.1, 1.2, "high"),
        ],
    )


def test_outlier_detection_is_exact_at_arbitrary_precision(spark):
    frac_zeros, int_zeros = "0" * 39, "0" * 400
    cases = {
        "Near": (
            ["1,1", "1.2"],
            ["0.8" + frac_zeros, "1.5"],
            ["0.7" + "9" * 16, "0.7" + "9" * 39],
            ["1.5" + "0" * 15 + "1"],
        ),
        "Fine": (
            [f"-1.{frac_zeros}5", f"-1.{frac_zeros}4"],
            [f"-1.{frac_zeros}8", f"-1.{frac_zeros}1"],
            [f"-1.{frac_zeros}81"],
            ["-1", "-0"],
        ),
        "Huge": (
            [f"1{int_zeros}", f"2{int_zeros}"],
            [f"-2{int_zeros}", f"05{int_zeros}"],
            [f"-2{int_zeros}.1"],
            [f"5{int_zeros},{frac_zeros}1"],
        ),
    }
    values = [
        (name, value)
        for name, (quartiles, *extremes) in cases.items()
        for value in sum(extremes, quartiles * 9)
    ]
    rows = (
        make_fact(document_id=str(i), field_name=name, field_value=value)
        for i, (name, value) in enumerate(values)
    )
    metadata_df = make_df(
        spark,
        "field_metadata",
        [{"field_name": name, "field_type": "Zahl"} for name in cases],
    )
    expected = [
        pair
        for *_, low, high in cases.values()
        for pair in [*product(low, ["low"]), *product(high, ["high"])]
    ]
    assert_rows(
        find_numeric_outliers(facts(spark, *rows), metadata_df).select(
            "field_value", "side"
        ),
        expected,
    )


def test_each_date_repair_method(spark):
    # Synthetic, deliberately corrupted dates. The valid dates have an entry delay of five days.
    expected_repairs = {
        "2023-03-04": (date(2023, 3, 4), "respelled"),
        "4. März 2023": (date(2023, 3, 4), "respelled"),
        "04.03.2023 10:15": (date(2023, 3, 4), "respelled"),
        "04.03.2033": (date(2023, 3, 4), "typo"),
        "03.14.2023": (date(2023, 3, 14), "typo"),
        "28.12.2023": (date(2022, 12, 28), "typo"),
        "30.02.2023": (date(2023, 2, 28), "month_only"),
        "03.2023": (date(2023, 3, 15), "month_only"),
        "01.01.1900": (date(2023, 3, 15), "entry_date"),
        "unbekannt": (date(2023, 3, 15), "entry_date"),
        "k. A.": (date(2023, 3, 15), "redelivered"),
    }
    rows = [
        visit("P1", raw_date, document_id=raw_date, recorded_on="20.03.2023")
        for raw_date in expected_repairs
    ]
    rows.append(
        visit("P1", "15.03.2023", document_id="k. A.", recorded_on="20.03.2023")
    )
    rows.append(visit("P1", "?", recorded_on=None, export_date=None))
    assert_rows(
        propose_date_repairs(events(facts(spark, *rows))).select(
            "field_value", "proposed_date", "method"
        ),
        [
            *((raw_date, *proposal) for raw_date, proposal in expected_repairs.items()),
            ("?", None, None),
        ],
    )


def test_repair_recovers_held_out_dates(spark):
    rng = random.Random(1)
    true_dates, rows = {}, []
    for i in range(600):
        day = true_dates[str(i)] = date(2020, 1, 1) + timedelta(rng.randrange(1400))
        # Synthetic, deliberately corrupted date strings.
        corrupted = [
            f"{day}",
            f"{day:%d.%m.}{day.year + 10}",
            f"{day:%m.%Y}",
            f"{day:%d.%m.%Y} 08:00",
            "00.00.0000",
        ]
        raw_date = rng.choice(corrupted) if i < 300 else f"{day:%d.%m.%Y}"
        entry_date = day + timedelta(int(rng.expovariate(1 / 7)))
        rows.append(visit(str(i), raw_date, recorded_on=f"{entry_date:%d.%m.%Y}"))
    events_df = events(facts(spark, *rows))
    repaired = collect_tuples(
        apply_date_repairs(events_df, propose_date_repairs(events_df)),
        "patient_id",
        "event_date",
    )
    errors = [
        abs((day - true_dates[patient_id]).days)
        for patient_id, day in repaired
        if int(patient_id) < 300
    ]
    assert all(
        day == true_dates[patient_id]
        for patient_id, day in repaired
        if int(patient_id) >= 300
    )
    assert sum(error == 0 for error in errors) > 0.55 * 300
    assert sum(error <= 14 for error in errors) > 0.95 * 300


def test_repair_increases_followup_patient_counts(spark, cohort_dir):
    totals = queries.followup_after_repair(spark, cohort_dir).groupBy().sum().first()
    assert totals["sum(actual)"] > totals["sum(actual_before)"]
    assert totals["sum(expected)"] > totals["sum(expected_before)"]


def test_approx_patient_counts_are_within_tolerance_after_rerun(
    spark, rough_dir, tmp_path
):
    approx_patient_counts(spark, rough_dir, str(tmp_path))
    _, exact_rows = run_sql(
        "SELECT DISTINCT center, export_date, patient_id FROM form_facts", rough_dir
    )
    exact_rows = [row for row in exact_rows if None not in row[1:]]
    estimates = collect_tuples(approx_patient_counts(spark, rough_dir, str(tmp_path)))
    assert Counter(row[:2] for row in estimates) == Counter(
        {row[:2] for row in exact_rows}
    )
    for center, day, delivered, cumulative in estimates:
        assert delivered == pytest.approx(
            len({p for c, d, p in exact_rows if c == center and d == day}),
            rel=0.04,
            abs=2,
        )
        assert cumulative == pytest.approx(
            len({p for c, d, p in exact_rows if c == center and d <= day}),
            rel=0.04,
            abs=2,
        )


def test_entry_delay_quantiles_are_within_rank_tolerance(spark, rough_dir):
    _, groups = run_sql(
        f"""SELECT center, organ, list_sort(list(entered - event_date))
        FROM ({load_sql_definition("dated_events")}) JOIN ({load_sql_definition("entry_dates")}) USING (recorded_on)
        WHERE event_kind = 'DateFU' AND entered - event_date IS NOT NULL GROUP BY ALL""",
        rough_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_entry_delay(spark, rough_dir))
    }
    assert len(actual) == len(groups)
    for center, organ, delays in groups:
        n, *quantiles = actual[center, organ]
        assert n == len(delays)
        for prob, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_right(delays, delay) >= (prob - 0.005) * n
            assert bisect_left(delays, delay) <= (prob + 0.005) * n


def test_frequent_values_are_complete_and_within_tolerance(spark, rough_dir):
    _, counts = run_sql(
        """SELECT field_name, field_value, count(*), sum(count(*)) OVER (PARTITION BY field_name)
        FROM form_facts WHERE field_value IS NOT NULL GROUP BY field_name, field_value""",
        rough_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_frequent_values(spark, rough_dir))
    }
    for field, value, count, total in counts:
        if (field, value) in actual:
            assert count >= 0.01 * total
            assert actual.pop((field, value)) == (
                total,
                pytest.approx(count, abs=0.01 * total),
            )
        else:
            assert count < 0.02 * total
    assert not actual


def test_audit_samples_five_percent_of_each_stratum(spark, rough_dir):
    _, population = run_sql(
        """SELECT DISTINCT patient_id, center, organ, document_id FROM form_facts
        WHERE status = 2 AND patient_id IS NOT NULL AND document_id IS NOT NULL""",
        rough_dir,
    )
    sizes = Counter(row[1:3] for row in population)
    sampled_rows = collect_tuples(queries.audit_document_sample(spark, rough_dir))
    assert len({row[:4] for row in sampled_rows} & set(population)) == len(sampled_rows)
    assert Counter((*row[1:3], *row[4:]) for row in sampled_rows) == {
        (*stratum, size, size / math.ceil(size / 20)): math.ceil(size / 20)
        for stratum, size in sizes.items()
    }
