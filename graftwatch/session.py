"""Spark session setup and performance tuning. None of these settings affect job results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sets of dates and field names are small, so many fit in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "200000",
}

# Roughly 400,000 facts in Parquet, which a task can sort without spilling.
STORED_BYTES_PER_PARTITION = 3 * 1024 * 1024
MAX_PARTITIONS = 20_000

# Stored and shuffled data is compressed, so sorting or hashing it needs many times its size in memory.
TASK_BYTES = 16 * 1024 * 1024

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config take precedence over ``SQL_SETTINGS``."""
    builder = SparkSession.builder.appName("graftwatch").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale up the initial shuffle partition count to suit the total source size of ``tables``."""
    spark = tables[0].sparkSession
    target_partitions = min(
        sum(map(_estimate_source_bytes, tables)) // STORED_BYTES_PER_PARTITION,
        MAX_PARTITIONS,
    )
    previous_value = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    spark.conf.set(
        _INITIAL_PARTITIONS_CONF, max(target_partitions, get_shuffle_partitions(spark))
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS_CONF)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_CONF, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of input and coalesced shuffle partitions at ``TASK_BYTES``.

    By default, Spark targets one task per core regardless of the initial shuffle partition count, so task memory
    grows with the input until a task reads 128 MB of files or 64 MB of shuffle data. Lower session limits are kept.
    """
    previous_values = {key: spark.conf.get(key, None) for key in _TASK_SIZE_CONFS}
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in _TASK_SIZE_CONFS:
        spark.conf.set(key, min(as_bytes(spark.conf.get(key)), TASK_BYTES))
    try:
        yield
    finally:
        for key, size in previous_values.items():
            if size is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, size)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    with _listing_lock:
        previous_value = spark.conf.get(_LISTING_PARALLELISM_CONF)
        spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_CONF, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that a small job does not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def _estimate_source_bytes(table: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf nodes, since Spark greatly overestimates the size of join output."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(
        size for size in sizes if size < table.sparkSession._jconf.defaultSizeInBytes()
    )
