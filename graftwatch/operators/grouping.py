"""Multi-step per-key transformations that share a single shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.operators.joins import (
    broadcast_if_small,
    detect_hot_keys,
    null_safe_join,
)
from graftwatch.scratch import stage

DataFrameTransform = Callable[[DataFrame], DataFrame]


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: DataFrameTransform,
    hot_key_transform: DataFrameTransform | None = None,
) -> DataFrame:
    """Apply aggregations and window functions whose grouping columns all include ``keys``.

    By default, Spark shuffles before each step. Repartitioning by ``keys`` once lets every step run without
    another shuffle. That would send all rows of a hot key to one task, so hot keys are processed separately
    with a shuffle per step, where partial aggregation reduces them before the first shuffle.
    """
    is_hot = detect_hot_keys(df, keys)
    if is_hot is None:
        return transform(df.repartition(*keys))
    return transform(df.filter(~is_hot).repartition(*keys)).unionByName(
        (hot_key_transform or transform)(df.filter(is_hot))
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the distinct rows with the highest ``version_col`` per key. Null versions count as oldest."""

    def get_latest_by_rank(non_hot_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc_nulls_last(version_col))
        )
        return (
            non_hot_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
            .distinct()
        )

    def get_latest_by_semi_join(hot_df: DataFrame) -> DataFrame:
        deduplicated = stage(hot_df.distinct())
        latest_versions = deduplicated.groupBy(*keys).agg(
            F.max(version_col).alias(version_col)
        )
        return null_safe_join(
            deduplicated,
            broadcast_if_small(latest_versions),
            [*keys, version_col],
            "semi",
        )

    return apply_per_key(df, keys, get_latest_by_rank, get_latest_by_semi_join)
