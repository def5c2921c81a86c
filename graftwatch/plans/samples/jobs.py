"""Job that computes and saves the biosample tables."""

from datetime import date

from pyspark.sql import DataFrame

from graftwatch.plans.samples import register
from graftwatch.scratch import stage
from graftwatch.session import run_concurrently, shuffles_sized_for, small_tasks
from graftwatch.sources.export_folder import ExportFolder
from graftwatch.sources.store import TableSet, get_result_set


def save_biosamples(
    exports: ExportFolder,
    facts: DataFrame,
    result_dir: str | None,
    cutoff: date | None = None,
    with_register: bool = False,
) -> TableSet:
    """Overwrite the ``biosamples`` table set with counts for both sample kinds and, optionally, the sample register.

    Tubes are distinguished by all identifier columns present in the forms. A kind with no files produces no rows.
    """
    identifiers = exports.sample_identifiers
    with small_tasks(exports.spark):
        samples, types, roster = run_concurrently(
            exports.spark,
            exports.identified_samples,
            lambda: stage(register.get_sample_types(exports)),
            lambda: stage(register.build_patient_roster(facts)),
        )
    inputs = samples, types, roster, identifiers
    result_set = get_result_set(exports.spark, result_dir, "biosamples")
    with shuffles_sized_for(samples, roster), small_tasks(
        exports.spark
    ), result_set.begin(cutoff) as run:
        if with_register:
            run.replace("register", register.build_sample_register(*inputs))
            counts = register.count_from_register(run.read("register"))
        else:
            run.drop("register")
            counts = register.count_matched_samples(*inputs)
        run.replace_all(
            counts=register.compute_marginals(counts),
            malformed_records=exports.malformed_sample_records(),
        )
    return result_set
