"""Dated snapshots of the fact table, stored under one folder and discovered by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.filesystem import Location
from graftwatch.sources.store import TableSet
from graftwatch.writing import write_partitioned

PREFIX = "facts_"


def write_yearly_snapshots(facts: DataFrame, folder: str) -> list[str]:
    """Write one ``facts_YYYY`` snapshot per export year, excluding facts with a null export date.

    The facts are scanned and written once, partitioned by year. Each partition is then published separately.
    """
    spark = facts.sparkSession
    staging_dir = Location(spark, folder).new_folder("draft")
    try:
        years_dir = staging_dir / "years"
        name = F.format_string(f"{PREFIX}%04d", F.year("export_date"))
        dated_facts = facts.filter(F.col("export_date").isNotNull())
        write_partitioned(
            dated_facts.withColumn("snapshot", name), years_dir.path, "snapshot"
        )
        names = [
            partition.removeprefix("snapshot=")
            for partition in years_dir.names(folders_only=True)
        ]
        for name in names:
            with TableSet(spark, f"{folder}/{name}").begin() as run:
                run.adopt("facts", years_dir / f"snapshot={name}", facts.schema)
        return names
    finally:
        staging_dir.remove()


def read_latest_snapshot(
    spark: SparkSession, folder: str
) -> tuple[str, DataFrame] | None:
    """Return the name and facts of the last published snapshot in name order, or None if there is none."""
    for name in reversed(Location(spark, folder).names(folders_only=True)):
        if (
            name.startswith(PREFIX)
            and (snapshot := TableSet(spark, f"{folder}/{name}")).names()
        ):
            return name, snapshot.read("facts")
    return None
