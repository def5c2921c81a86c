import inspect
from collections.abc import Sequence
from datetime import date
from functools import wraps

import pytest

from graftwatch import cli

QUERIES = cli.available_queries()


@pytest.fixture
def options_of(monkeypatch):
    """Return a function that captures the options the CLI passes to a query, without running the query."""

    def capture_options(name, *args):
        calls = []
        query_stub = wraps(QUERIES[name])(
            lambda spark, data_dir, **options: calls.append(options)
        )
        monkeypatch.setattr(cli, "available_queries", lambda: {name: query_stub})
        assert cli.main(["query", name, "tables", *args]) == 0
        return calls[0]

    monkeypatch.setattr(cli, "build_session", lambda: None)
    monkeypatch.setattr(cli, "_deliver", lambda result, output: None)
    return capture_options


def test_every_date_parameter_can_be_set_from_cli(options_of):
    day = date(2025, 3, 23)
    expected_by_type = {date: day, date | None: day, Sequence[date]: [day]}
    date_parameters = [
        (name, parameter)
        for name, query in QUERIES.items()
        for parameter in inspect.signature(query).parameters.values()
        if parameter.annotation in expected_by_type
    ]
    assert {parameter.name for _, parameter in date_parameters} == {
        "cutoff",
        *cli._EXTRA_DATE_OPTIONS,
    }
    for name, parameter in date_parameters:
        options = options_of(
            name, "--" + parameter.name.replace("_", "-"), "2025-03-23"
        )
        assert options[parameter.name] == expected_by_type[parameter.annotation]


def test_cutoff_defaults_to_today_and_other_defaults_are_logged(options_of, caplog):
    start_date = date.today()
    options = options_of("missed_visit_risk")
    assert (
        list(options) == ["cutoff"] and start_date <= options["cutoff"] <= date.today()
    )
    assert "--training-end is not given" in caplog.text


def test_unsupported_date_option_is_rejected(options_of):
    with pytest.raises(SystemExit, match="cohort_counts takes no --last-week"):
        options_of("cohort_counts", "--last-week", "2025-03-23")
