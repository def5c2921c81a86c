"""Null-safe equi-joins with size-checked broadcasts and skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import frequent_items
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions

CATALOGUE_LIMIT_BYTES = 16 * 1024 * 1024
MAX_SALTS = 1024

# A key is hot if it has more than 1/n of the rows, where n is the shuffle partition count clamped to these bounds.
MIN_HOT_ONE_IN = 100
MAX_HOT_ONE_IN = 2000

# Bloom filter size in 64-bit words. The false positive rate is about 5% with ten million keys.
BLOOM_FILTER_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. ``how`` is inner, left, semi or anti."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table (files, fields or codes) if it is within the size limit.

    The optimizer greatly overestimates the size of join results, so a table over the limit is staged and
    rechecked using its size on disk. If it is still too large, it falls back to a shuffle join.
    """
    if estimate_size_in_bytes(lookup) > CATALOGUE_LIMIT_BYTES:
        lookup = stage(lookup)
        if estimate_size_in_bytes(lookup) > CATALOGUE_LIMIT_BYTES:
            return lookup
    return F.broadcast(lookup)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` between a potentially skewed ``df`` and a ``lookup`` with few rows per key.

    If either side is within the session's broadcast threshold, the other is not shuffled. Otherwise the keys
    found by ``detect_hot_keys`` are salted, and their lookup rows are replicated for each salt.

    Args:
        key_source: A table with the same hot keys as ``df`` that is cheaper to scan.
    """
    if _is_broadcastable(lookup):
        return null_safe_join(df, lookup, keys, how)
    if _is_broadcastable(df):
        return null_safe_join(
            df, null_safe_join(lookup, df.select(*keys), keys, "semi"), keys, how
        )

    is_hot = detect_hot_keys(df if key_source is None else key_source, keys)
    if is_hot is None:
        return null_safe_join(df, lookup, keys, how)
    n_salts = F.when(
        is_hot, min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it is stable across task retries.
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``join_skewed`` where either side may have hot keys.

    The right side of a left join cannot be split. However, a key that is hot on the right is guaranteed to
    match, so for those keys an inner join with the sides swapped is equivalent.
    """
    is_hot = None if _is_broadcastable(right) else detect_hot_keys(right, keys)
    if is_hot is None:
        return join_skewed(left, right, keys, "left")
    hot_right = right.filter(is_hot)
    non_hot_left = null_safe_join(
        left, broadcast_if_small(hot_right.select(*keys).distinct()), keys, "anti"
    )
    hot_joined = join_skewed(hot_right, left.filter(is_hot), keys)
    return join_skewed(non_hot_left, right.filter(~is_hot), keys, "left").unionByName(
        hot_joined
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not.

    The lookup keys are broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled and a subsequent
    exact join only has to shuffle the candidates. The false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(F.lit("filter"), *keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bit_indices = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        for bit_index in bit_indices
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def bloom_semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a semi ``join_skewed``, using a Bloom filter to drop most unmatched rows before any shuffle."""
    if not _is_broadcastable(lookup) and not _is_broadcastable(df):
        df, _ = split_by_bloom_filter(df, lookup, keys)
    return join_skewed(df, lookup, keys, "semi")


def bloom_left_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``join_skewed`` for low match rates. A Bloom filter lets most unmatched rows skip the shuffle."""
    if _is_broadcastable(lookup) or _is_broadcastable(df):
        return join_skewed(df, lookup, keys, "left")
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    return join_skewed(candidates, lookup, keys, "left", df).unionByName(
        unmatched, allowMissingColumns=True
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys frequent enough to skew a shuffle, or None if there are none.

    Scans the key columns once with a fixed-size frequent-items sketch, without shuffling input rows.
    """
    spark = df.sparkSession
    threshold_denominator = min(
        max(get_shuffle_partitions(spark), MIN_HOT_ONE_IN), MAX_HOT_ONE_IN
    )
    key_hash = F.xxhash64(*keys)
    n_sketches = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    n_rows, top_items = (
        df.coalesce(n_sketches)
        .agg(F.count("*"), frequent_items(key_hash, threshold_denominator))
        .first()
    )
    hot_hashes = [
        item for item, count in top_items if count * threshold_denominator > n_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
