"""Test the physical plan properties that the reports rely on to scale."""

import re

import pytest

from graftwatch.cli import available_queries
from graftwatch.model import ENROLMENT_KEY

# Maximum number of (fact table scans, shuffles) allowed for each report.
PLAN_BUDGETS = {
    "cohort_counts": (1, 2),
    "enrolment_trend": (1, 3),
    "form_coverage": (1, 2),
    "followup_events": (1, 0),
    "followup_patients": (1, 1),
    "followup_series": (1, 2),
    "followup_history": (1, 2),
    "followup_schedule_sweep": (1, 2),
    "followup_visits": (1, 3),
    "visit_gaps": (1, 1),
    "missing_by_field": (1, 1),
    "missing_by_form": (1, 1),
    "missing_field_pairs": (1, 3),
    "completeness_as_of": (1, 3),
    "field_profile": (1, 2),
}


def get_query_plan(spark, name: str, data_dir: str, capsys) -> str:
    available_queries()[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_is_within_budget_without_joins_or_python_udfs(
    spark, cohort_dir, capsys, name
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(spark, name, cohort_dir, capsys), re.MULTILINE
    )
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert 0 < operators.count("Scan") <= max_scans
    assert operators.count("Exchange") <= max_shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Join|Cartesian|Python|Arrow", operator)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, cohort_dir, capsys):
    plan = get_query_plan(spark, "followup_patients", cohort_dir, capsys)
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert "GreaterThan(status,0)" in pushed_filters
    assert "StringContains(field_name,TxDate)" in pushed_filters
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *ENROLMENT_KEY,
        "status",
        "file_path",
        "field_name",
        "field_value",
    }
