"""Read and write the cohort's input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graftwatch.filesystem import Location
from graftwatch.model import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    location = Location(spark, _table_path(data_dir, name))
    if not location.exists():
        raise FileNotFoundError(f"The table {name} does not exist: {location.path}")
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write one input table with the columns of its declared schema. Fails if the table already exists."""
    df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
        _table_path(data_dir, name)
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived fact table, which has one row per export, file, document and field."""
    return read_table(spark, data_dir, "form_facts")


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
