"""Jobs that save the follow-up report and the overdue worklist."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.plans.followup import adherence, pages
from graftwatch.plans.followup.timelines import events, build_timelines
from graftwatch.plans.followup.visits import find_overdue_milestones
from graftwatch.sources.store import TableSet, get_result_set
from graftwatch.study import STANDARD_SCHEDULE, Schedule


def save_followup(
    facts: DataFrame,
    result_dir: str | None,
    cutoff: date | None = None,
    schedule: Schedule = STANDARD_SCHEDULE,
) -> TableSet:
    """Overwrite the ``followup`` result set with the report and its chart series. The cut-off defaults to today."""
    cutoff = cutoff or date.today()
    result_set = get_result_set(facts.sparkSession, result_dir, "followup")
    with result_set.begin(cutoff) as run:
        run.replace(
            "report", adherence.report(build_timelines(events(facts)), cutoff, schedule)
        )
        run.replace("series", pages.series(run.read("report")))
    return result_set


def save_overdue_worklist(
    facts: DataFrame,
    result_dir: str | None,
    cutoff: date | None = None,
    schedule: Schedule = STANDARD_SCHEDULE,
) -> TableSet:
    """Overwrite the ``overdue`` result set with the overdue milestones, partitioned by centre."""
    cutoff = cutoff or date.today()
    result_set = get_result_set(facts.sparkSession, result_dir, "overdue")
    overdue = find_overdue_milestones(build_timelines(events(facts)), cutoff, schedule)
    with result_set.begin(cutoff) as run:
        run.replace("worklist", overdue, folders={"for_center": F.col("center")})
    return result_set
