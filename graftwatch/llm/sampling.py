"""Bounded-size sampling for fitting small models. Samples are deterministic and independent of partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.operators.joins import join_skewed
from graftwatch.scratch import stage


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows, choosing those with the lowest hashes."""
    candidates = df.filter(_lot(df) * df.count() < _oversample_size(size)).distinct()
    return candidates.orderBy(_lot(df)).limit(size)


def stratified_bounded_sample(df: DataFrame, stratum_col: str, size: int) -> DataFrame:
    """Take a ``bounded_sample`` per stratum, numbered from 1 in ``draw``. Duplicates share a hash, so they count once."""
    stratum_counts = stage(
        df.groupBy(stratum_col).agg(
            F.count_distinct(F.xxhash64(*df.columns)).alias("_total")
        )
    )
    with_counts = join_skewed(df, stratum_counts, [stratum_col])
    candidates = (
        with_counts.filter(_lot(df) * F.col("_total") < _oversample_size(size))
        .drop("_total")
        .distinct()
    )
    sample_rank = F.row_number().over(Window.partitionBy(stratum_col).orderBy(_lot(df)))
    return candidates.withColumn("draw", sample_rank).filter(F.col("draw") <= size)


def _lot(df: DataFrame) -> Column:
    """Return the row hash scaled to [0, 1]."""
    return F.xxhash64(*df.columns) / 2.0**64 + 0.5


def _oversample_size(size: int) -> float:
    """Return the expected number of rows to shuffle and sort, which is over six standard deviations above ``size``."""
    return (size**0.5 + 6) ** 2
