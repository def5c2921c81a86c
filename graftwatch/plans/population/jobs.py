"""The population job."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from graftwatch.functions.facts import filter_enrolment_facts
from graftwatch.model import ENROLMENT_KEY
from graftwatch.plans.population.counts import (
    cohort_counts,
    cohort_crosstab,
    find_multi_organ_patients,
)
from graftwatch.plans.population.recruitment import enrolment_trend
from graftwatch.plans.population.sketches import patient_sketches
from graftwatch.scratch import stage, transient_scratch
from graftwatch.sources.store import TableSet, get_result_set
from graftwatch.study import TRANSPLANT_COHORT, Study

log = logging.getLogger(__name__)


def save_population(
    facts: DataFrame,
    result_dir: str | None,
    study: Study = TRANSPLANT_COHORT,
    cutoff: date | None = None,
) -> TableSet:
    """Overwrite the ``population`` table set, and warn how many patients are double-counted in its totals."""
    table_set = get_result_set(facts.sparkSession, result_dir, "population")
    with transient_scratch(), table_set.begin(cutoff) as run:
        # All four tables ignore duplicates, so they can share one scan for the distinct enrolment forms.
        forms = stage(
            filter_enrolment_facts(facts)
            .select(*ENROLMENT_KEY, "recorded_on", "file_path")
            .distinct()
        )
        run.replace_all(
            cohort_counts=cohort_counts(forms),
            crosstab=cohort_crosstab(cohort_counts(forms), study),
            enrolment_trend=enrolment_trend(forms),
            two_organ_patients=find_multi_organ_patients(forms),
        )
    n_double_counted = table_set.read("two_organ_patients").count()
    log.warning(
        "%d patients are entered with two organs and count twice in the totals",
        n_double_counted,
    )
    return table_set


def add_patient_sketches(facts: DataFrame, result_dir: str | None) -> DataFrame:
    """Append the sketches of these facts to the ``patient_sketches`` table set, and return all stored sketches."""
    table_set = get_result_set(facts.sparkSession, result_dir, "patient_sketches")
    with table_set.begin() as run:
        run.append("sketches", patient_sketches(facts))
    return table_set.read("sketches")
