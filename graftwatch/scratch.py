"""Staging of intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

A staged table survives executor loss, truncates the lineage of an iterative job, and gives the
optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from graftwatch.filesystem import Location, OwnFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_transient_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "transient_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graftwatch-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_result_folder(spark: SparkSession, purpose: str) -> str:
    """Create a default output folder for when the caller specifies none. It persists after the session ends."""
    return get_shared_folder(spark).new_folder(purpose).path


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted when the enclosing ``transient_scratch`` block, or else the process, exits."""
    folder = get_shared_folder(spark).new_folder(purpose)
    scoped_folders = _transient_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Delete all data staged within the block on exit. Results must be saved before the block ends."""
    folders: list[OwnFolder] = []
    token = _transient_folders.set(folders)
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to temporary Parquet files and return a DataFrame that reads them."""
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage ``df`` and return the staged DataFrame with the number of rows matching ``condition``."""
    staged = stage(df)
    return staged, staged.filter(condition).count()
