"""Query entry points for the deliveries landed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from graftwatch.plans.ingest import facts, persons
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.plans.ingest.renames import build_field_dictionary
from graftwatch.sources.deliveries import LandedTables
from graftwatch.sources.store import get_result_set
from graftwatch.sources.tables import read_facts, read_table


def entry_state_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry codes and their labels for each export."""
    return facts.build_entry_state_dictionary(
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "entry_states"),
    )


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest attributes and whether the patient is in the archived cohort."""
    attributes = persons.person_attributes(
        FormImport(LandedTables(spark, data_dir), parse_once=False)
    )
    return persons.build_person_profiles(attributes, read_facts(spark, data_dir))


def renamed_field_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data dictionary that maps every source column name to its canonical field name."""
    return build_field_dictionary(LandedTables(spark, data_dir))
