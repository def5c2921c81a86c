"""Partitioned Parquet writes whose memory usage does not grow with the number of rows per task."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Each open file buffers at most one row group.
MAX_OPEN_FILES = 48
ROW_GROUP_BYTES = 16 * 1024 * 1024

_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_before: dict[SparkSession, str] = {}


def write_partitioned(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` to Parquet, partitioned by ``columns``.

    By default, Spark first sorts each task's rows by the partition columns, and facts take about 50x their on-disk
    size in memory. Here each task keeps one file open per output partition. It falls back to sorting only above
    ``MAX_OPEN_FILES`` partitions, so data that exceeds this limit should be rebalanced by ``columns``.
    """
    with _concurrent_file_writers(rows.sparkSession):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *columns
        ).parquet(path)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers. Writes may overlap, so the last to finish restores the session config."""
    with _lock:
        if not _active_writes[spark]:
            _before[spark] = spark.conf.get(_MAX_CONCURRENT_WRITERS_CONF)
            # Add one because Spark falls back to sorting as soon as it reaches the limit.
            spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, MAX_OPEN_FILES + 1)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, _before.pop(spark))
