"""Streaming sink that keeps a persisted table up to date."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graftwatch.model import BY_CENTER, SCHEMAS
from graftwatch.scratch import transient_scratch
from graftwatch.sources.store import Run, TableSet

# State grows with the cohort, so store it off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table_name: str,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Stream Parquet files recursively from ``feed_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    ).parquet(feed_dir)


@dataclass(frozen=True)
class LiveTable:
    """Applies each micro-batch of ``changes`` to the table ``name`` in ``saved`` with exactly-once semantics.

    The streaming checkpoint is stored in the same folder as the table. Each batch is committed atomically
    with its batch ID, so a batch replayed after a crash is detected and not applied again.

    Attributes:
        output_mode: What each batch contains: the full result (complete), changed rows (update), or new
            rows (append).
    """

    changes: DataFrame
    output_mode: str
    saved: TableSet
    name: str
    apply: Callable[[Run, DataFrame], object]

    @classmethod
    def replacing(cls, result: DataFrame, table_set: TableSet, name: str) -> Self:
        """Create a table that is fully overwritten on each batch. Intended for small aggregates."""
        return cls(
            result, "complete", table_set, name, lambda run, df: run.replace(name, df)
        )

    @classmethod
    def upserting(
        cls, result: DataFrame, table_set: TableSet, name: str, keys: tuple[str, ...]
    ) -> Self:
        """Create a table that upserts only changed rows. Intended for per-enrolment or per-document aggregates."""
        return cls(
            result,
            "update",
            table_set,
            name,
            lambda run, df: run.upsert(name, df, keys, BY_CENTER),
        )

    @classmethod
    def counting_distinct(
        cls,
        df: DataFrame,
        count_fn: Callable[[DataFrame], DataFrame],
        table_set: TableSet,
        name: str,
    ) -> Self:
        """Create a table of running counts ``n`` over rows deduplicated across all batches.

        ``count_fn`` is applied to each batch's previously unseen rows, and its output is added to the stored counts.
        Deduplication uses an aggregation which, unlike ``dropDuplicates``, combines duplicates before the
        shuffle: a row is new if all its occurrences so far have the same batch token.
        """

        def update_counts(run: Run, new_rows: DataFrame) -> None:
            counts = count_fn(new_rows)
            if run.has(name):
                keys = [column for column in counts.columns if column != "n"]
                counts = (
                    counts.unionByName(run.read(name))
                    .groupBy(*keys)
                    .agg(F.sum("n").alias("n"))
                )
            run.replace(name, counts)

        is_new = (F.min("_mark") == F.max("_mark")).alias("_is_new")
        deduplicated = (
            df.withColumn("_mark", _random_batch_token(df.sparkSession))
            .groupBy(*df.columns)
            .agg(is_new)
        )
        return cls(
            deduplicated.filter("_is_new").drop("_is_new"),
            "update",
            table_set,
            name,
            update_counts,
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def read(self) -> DataFrame:
        return self.saved.read(self.name)

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.saved.location.path}/_progress")
            .foreachBatch(self._publish)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the original config can be restored immediately.
        conf = self.saved.spark.conf
        defaults = _state_settings(self.saved.spark)
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.saved.index().batch_id:
            # An already committed batch must still be executed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with transient_scratch(), self.saved.begin() as run:
            run.index.batch_id = batch_id
            self.apply(run, batch_df)


def _random_batch_token(spark: SparkSession) -> Column:
    """Return an unseeded random 64-bit token, generated once per batch. Timestamps could collide across batches."""
    token = F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    return spark.range(1, numPartitions=1).select(token).scalar()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state settings. Local mode uses one partition per core, not 200, as each opens a state store per batch."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STATE_SETTINGS
    return STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
