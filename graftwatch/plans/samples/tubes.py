"""Persisted table holding the current state of each sample tube.

The table stores the latest row per tube, including discarded tubes, and the IDs of the files it appeared in.
Merges into this state are idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.model import STATUS_CREATED
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.plans.samples.register import with_integer_status
from graftwatch.scratch import stage, transient_scratch
from graftwatch.sources.store import TableSet

TUBE_KEY = ["id_sample", "kind"]

_TABLE = "tube_states"
_DEDUP_ORDER_COLUMNS = ("arrived_at", "status", "patient_id", "type_code")


def get_delivered_tubes(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return the sample rows from ``files`` that have a barcode and a parseable status, with their arrival time."""
    return (
        with_integer_status(samples)
        .filter(F.col("id_sample").isNotNull() & F.col("status").isNotNull())
        .join(broadcast_if_small(files.select("file_id", "arrived_at")), "file_id")
        .select(*TUBE_KEY, *_DEDUP_ORDER_COLUMNS, "file_id")
    )


def merge_tubes(table_set: TableSet, updates: DataFrame) -> None:
    """Upsert the output of ``get_delivered_tubes`` into the stored table, writing only the affected tubes."""
    with transient_scratch(), table_set.begin() as run:
        if run.has(_TABLE):
            update_keys = stage(updates.select(*TUBE_KEY).distinct())
            existing = run.read_around(_TABLE, update_keys).join(
                update_keys, TUBE_KEY, "semi"
            )
            updates = updates.unionByName(
                existing.withColumn("file_id", F.explode("file_ids")).drop("file_ids")
            )
        run.upsert(_TABLE, _get_latest_tube_states(updates), TUBE_KEY)


def current_tubes(table_set: TableSet) -> DataFrame:
    """Return the stored tubes, excluding discarded ones."""
    n_deliveries = F.array_size("file_ids").cast("long").alias("n_deliveries")
    active_tubes = table_set.read(_TABLE).filter(F.col("status") >= STATUS_CREATED)
    return active_tubes.select(
        "kind", "id_sample", "patient_id", "type_code", "status", n_deliveries
    )


def _get_latest_tube_states(df: DataFrame) -> DataFrame:
    """Keep the latest row per tube, breaking ties by lowest status, patient ID and type code (nulls last)."""
    sort_key = F.struct(
        (F.lit("1970-01-01").cast("timestamp_ntz") - F.col("arrived_at")).alias("age"),
        "status",
        F.col("patient_id").isNull().alias("lacks_patient"),
        "patient_id",
        F.col("type_code").isNull().alias("lacks_type"),
        "type_code",
        "arrived_at",
    )
    return (
        df.groupBy(*TUBE_KEY)
        .agg(
            F.min(sort_key).alias("winner"), F.collect_set("file_id").alias("file_ids")
        )
        .select(
            *TUBE_KEY,
            *(f"winner.{column}" for column in _DEDUP_ORDER_COLUMNS),
            "file_ids",
        )
    )
