"""Table interface to the centres' deliveries, backed by either raw export folders or landed tables."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.model import BLOOD_SAMPLE, OTHER_SAMPLE
from graftwatch.operators.rows import union_all
from graftwatch.sources.manifest import describe_files
from graftwatch.sources.tables import read_table
from graftwatch.study import TRANSPLANT_COHORT, Study


class Deliveries(ABC):
    """Base class for a set of exports. Jobs use this interface so that they can run on either source type."""

    def __init__(self, spark: SparkSession, study: Study) -> None:
        self.spark = spark
        self.study = study

    @cached_property
    def manifest(self) -> DataFrame:
        """The file manifest, with one row per file. See ``describe_files``."""
        return describe_files(self.table("export_files"), self.study)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the file list, or the parsed rows of one sidecar or sample form type, as defined in ``SCHEMAS``."""

    @abstractmethod
    def records(self, files: DataFrame) -> DataFrame:
        """Return the raw records of the given manifest files. May also include records from other files."""

    def samples(self) -> DataFrame:
        """Return the union of both sample forms."""
        return union_samples(self.table("blood_samples"), self.table("other_samples"))


class LandedTables(Deliveries):
    """Exports that have already been loaded into the tables of a data folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = TRANSPLANT_COHORT
    ) -> None:
        super().__init__(spark, study)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self, files: DataFrame) -> DataFrame:
        return self.table("export_records")


def union_samples(blood_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Union the two sample forms, adding a ``kind`` discriminator column."""
    return union_all(
        [
            blood_df.withColumn("kind", F.lit(BLOOD_SAMPLE)),
            other_df.withColumn("kind", F.lit(OTHER_SAMPLE)),
        ]
    )
