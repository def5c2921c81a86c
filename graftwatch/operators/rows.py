"""Row-wise helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.session import get_shuffle_partitions

ROWS_PER_CHUNK = 100_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def explode_literals(values: Sequence) -> Column:
    """Explode a small list of literals, producing one row per value."""
    return F.explode(F.lit(list(values)))


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It cannot
    inline through a generator, so the columns are emitted by a single-row generator.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.select("*", F.inline(F.array(columns_struct)))


def distribute_work(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition small but compute-intensive rows into exactly ``n_partitions`` partitions.

    Adaptive query execution would coalesce them into one based on size. It respects an explicit count unless
    an earlier shuffle on the same columns makes this one redundant, which partitioning by their hash prevents.
    """
    return df.repartition(n_partitions, F.xxhash64(*df.columns))


def expand_ranges(df: DataFrame, start_col: str, end_col: str, name: str) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, or one row if the bounds are null.

    Ranges are chunked and repartitioned before they are exploded, so that neither one long range nor
    many ranges from one upstream task end up in a single task.
    """
    chunks = df.withColumn(
        name, F.explode_outer(F.sequence(start_col, end_col, F.lit(ROWS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col(name) + (ROWS_PER_CHUNK - 1), F.col(end_col))
    repartitioned = distribute_work(chunks, get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(
        name, F.explode_outer(F.sequence(name, chunk_end))
    ).drop(start_col, end_col)
