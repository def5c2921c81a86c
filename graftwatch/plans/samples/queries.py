"""Biobank queries over the landed samples and archived facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.plans.followup.timelines import events
from graftwatch.plans.samples import checks, lineage, register, timing, tubes
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.store import get_result_set
from graftwatch.sources.tables import read_facts, read_table
from graftwatch.study import DATA_LOCK_DATE

FIRST_MERGE_DAY = date(2024, 11, 1)
"""Tubes that arrived before this date form the initial load of the tube table."""


def sample_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated blood and other samples with their decoded type and the patient's centre and organ."""
    return register.build_sample_register(*_load_register_inputs(spark, data_dir))


def sample_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final samples per type, separately by centre and by organ."""
    return register.compute_marginals(
        register.count_matched_samples(*_load_register_inputs(spark, data_dir))
    )


def sample_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sample type by organ, with totals, for blood and for other samples."""
    return register.crosstab_type_by_organ(sample_marginals(spark, data_dir))


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of final samples of each kind (blood and other)."""
    return register.compute_totals(sample_marginals(spark, data_dir))


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final samples excluded from the counts, with the likely reason."""
    return checks.find_unmatched_samples(
        LandedTables(spark, data_dir).samples(), read_facts(spark, data_dir)
    )


def sample_code_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type codes that are missing from the code lists or mapped inconsistently across exports."""
    landed = LandedTables(spark, data_dir)
    return checks.find_type_code_problems(
        landed.samples(), register.get_sample_types(landed)
    )


def sample_milestone_coverage(
    spark: SparkSession, data_dir: str, cutoff: date = DATA_LOCK_DATE
) -> DataFrame:
    """Count the patients with stored samples from each follow-up window."""
    samples = LandedTables(spark, data_dir).samples()
    return timing.compute_milestone_coverage(
        samples, events(read_facts(spark, data_dir)), cutoff
    )


def sample_visit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sample to its patient's nearest follow-up visit."""
    return timing.match_nearest_visits(
        LandedTables(spark, data_dir).samples(), events(read_facts(spark, data_dir))
    )


def aliquot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each blood aliquot back to its primary tube."""
    return lineage.trace_aliquot_lineage(read_table(spark, data_dir, "blood_samples"))


def patient_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that are linked by shared barcodes."""
    return lineage.cluster_patient_ids(LandedTables(spark, data_dir).samples())


def sample_upsert(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    first_merge_day: date = FIRST_MERGE_DAY,
) -> DataFrame:
    """Load the tube table from the initial deliveries, upsert the later ones, and return the current tubes."""
    landed = LandedTables(spark, data_dir)
    result_set = get_result_set(spark, result_dir, "tubes")
    is_initial_load = F.col("arrived_at").cast("date") < first_merge_day
    for batch_filter in (is_initial_load, ~is_initial_load):
        tubes.merge_tubes(
            result_set,
            tubes.get_delivered_tubes(
                landed.samples(), landed.table("export_files").filter(batch_filter)
            ),
        )
    return tubes.current_tubes(result_set)


def _load_register_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    landed = LandedTables(spark, data_dir)
    return (
        landed.samples(),
        register.get_sample_types(landed),
        register.build_patient_roster(read_facts(spark, data_dir)),
    )
