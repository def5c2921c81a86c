"""Command-line interface: ``python -m graftwatch``, or ``spark-submit graftwatch/__main__.py`` on a cluster."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from graftwatch import plans
from graftwatch.plans.dashboard.jobs import (
    compute_headline_metrics,
    refresh_dashboard,
    run_reports_from_saved_import,
)
from graftwatch.plans.ingest.checks import bundle_problems
from graftwatch.plans.ingest.jobs import import_new_exports, land_exports
from graftwatch.session import build_session
from graftwatch.sources.export_folder import ExportFolder

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Date parameters that some queries accept besides the cut-off. Their defaults suit an archive ending in mid-2024.
_EXTRA_DATE_OPTIONS = {
    "last_week": "the Sunday that starts the last week for which every centre has delivered",
    "training_end": "the risk model learns from the transplants before this day",
    "recent_from": "deliveries from this day on are held against the earlier ones",
    "first_merge_day": "deliveries before this day are the initial load",
    "days": "the past days to report on",
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each plan's ``queries`` module, keyed by name."""
    packages = (package.name for package in pkgutil.iter_modules(plans.__path__))
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in available_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        args.run(build_session(), args)
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="graftwatch", description="Monitor a multi-centre transplant cohort."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="import all exports and replace all four reports"
    )
    refresh_parser.add_argument("input_dir")
    refresh_parser.add_argument("result_dir")
    refresh_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the cut-off day for follow-up; default today",
    )
    refresh_parser.set_defaults(run=_refresh)

    import_parser = subparsers.add_parser(
        "import", help="import the exports that have not been imported yet"
    )
    import_parser.add_argument("input_dir")
    import_parser.add_argument("result_dir")
    import_parser.add_argument(
        "--quiet-hours",
        type=float,
        default=0,
        help="skip exports with a file younger than this",
    )
    import_parser.set_defaults(run=_import)

    report_parser = subparsers.add_parser(
        "report",
        help="replace all four reports from the facts that are imported already",
    )
    report_parser.add_argument("input_dir")
    report_parser.add_argument("result_dir")
    report_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the cut-off day for follow-up; default today",
    )
    report_parser.set_defaults(run=_report)

    check_parser = subparsers.add_parser(
        "check", help="list the problems of the exports' files, without importing"
    )
    check_parser.add_argument("input_dir")
    check_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    check_parser.set_defaults(run=_check)

    land_parser = subparsers.add_parser(
        "land", help="copy the exports into the tables of a new data folder"
    )
    land_parser.add_argument("input_dir")
    land_parser.add_argument("data_dir")
    land_parser.set_defaults(run=_land)

    query_parser = subparsers.add_parser(
        "query", help="run one query on the tables of a data folder"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for queries that have one; default today",
    )
    for name, help_text in _EXTRA_DATE_OPTIONS.items():
        query_parser.add_argument(
            _to_cli_flag(name),
            type=date.fromisoformat,
            nargs="+" if name == "days" else None,
            help=help_text,
        )
    query_parser.add_argument(
        "--result-dir",
        help="where a query that saves tables keeps them from one call to the next",
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    query_parser.set_defaults(run=_query)

    subparsers.add_parser("list", help="name the queries")
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    _deliver(refresh_dashboard(spark, args.input_dir, args.result_dir, args.cutoff))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    export_names = import_new_exports(
        spark,
        args.input_dir,
        args.result_dir,
        quiet_for=timedelta(hours=args.quiet_hours),
    )
    print(f"New exports: {', '.join(export_names) or 'none'}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_reports_from_saved_import(spark, args.input_dir, args.result_dir, args.cutoff)
    _deliver(compute_headline_metrics(spark, args.result_dir))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    _deliver(bundle_problems(ExportFolder(spark, args.input_dir).manifest), args.output)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    land_exports(ExportFolder(spark, args.input_dir), args.data_dir)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {"cutoff": date.today()} if "cutoff" in query_params else {}
    for name in ("cutoff", "result_dir", *_EXTRA_DATE_OPTIONS):
        if value := getattr(args, name):
            if name not in query_params:
                raise SystemExit(f"{args.name} takes no {_to_cli_flag(name)}")
            options[name] = value
        elif name in query_params and name in _EXTRA_DATE_OPTIONS:
            log.warning(
                "%s is not given, so %s uses a default that may not suit these data",
                _to_cli_flag(name),
                args.name,
            )
    _deliver(query(spark, args.data_dir, **options), args.output)


def _to_cli_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _deliver(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
