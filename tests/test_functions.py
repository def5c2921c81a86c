from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graftwatch import TRANSPLANT_COHORT, Schedule
from graftwatch.functions.cells import split_cells
from graftwatch.functions.dates import VisitWindow, week_start
from graftwatch.functions.paths import extract_form_name, to_values_path
from graftwatch.functions.ratios import rounded_percentage
from tests.support import make_df, collect_tuples


def apply_to_texts(spark, column_fn, texts) -> dict:
    return dict(
        make_df(spark, "text string", zip(texts))
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def test_extracts_form_name_from_alternate_spellings_and_sidecars(spark):
    expected = {
        "Niere_General_information.csv": "General_information",
        "Herz/BacterialComp(E).csv": "Bac_Bacterial_complications",
        "LabBio/BloodSample(C).csv": "BloodSample",
        "General_information.bak": None,
        "General_information(X).csv": None,
        "General_information(E)(M).csv": None,
    }
    assert (
        apply_to_texts(
            spark,
            lambda path: extract_form_name(to_values_path(path), TRANSPLANT_COHORT),
            expected,
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(';"\n\r\\ aä😀', min_size=1), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_cells_round_trip(spark, records):
    expected = {
        ";".join('"' + cell.replace('"', '""') + '"' for cell in cells): cells
        for cells in records
    }
    assert apply_to_texts(spark, split_cells, expected) == expected


def test_splits_very_long_and_very_wide_records(spark):
    expected = {
        '"' + 'x""' * 200_000 + '"': ['x"' * 200_000],
        ";".join(['"a"'] * 50_000): ["a"] * 50_000,
    }
    assert apply_to_texts(spark, split_cells, expected) == expected


def test_weeks_start_on_sunday(spark):
    expected = {
        "2024-01-06": date(2023, 12, 31),
        "2024-01-07": date(2024, 1, 7),
        "1969-12-31": date(1969, 12, 28),
    }
    assert (
        apply_to_texts(spark, lambda text: week_start(text.cast("date")), expected)
        == expected
    )


def test_visit_window_clamps_to_month_end(spark):
    window = VisitWindow(F.lit(date(2023, 11, 30)), 3, 28)
    due_flags = [window.is_due(date(2024, 3, day)) for day in (28, 27)]
    bounds_df = spark.range(1).select(window.start, window.end, *due_flags)
    assert collect_tuples(bounds_df) == [
        (date(2024, 2, 1), date(2024, 3, 28), True, False)
    ]


def test_percentage_rounds_half_to_even(spark):
    ratios_df = make_df(
        spark, "part int, whole int", [(1, 32), (3, 32), (1, 4000), (1, 3), (1, 0)]
    )
    percentages_df = ratios_df.select(
        rounded_percentage(F.col("part"), F.col("whole"), 2)
    )
    assert collect_tuples(percentages_df) == [
        (3.12,),
        (9.38,),
        (0.02,),
        (33.33,),
        (None,),
    ]


@pytest.mark.parametrize(
    "arguments", [{"months": ()}, {"months": (6, 3)}, {"tolerance_days": -1}]
)
def test_schedule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Schedule(**arguments)
