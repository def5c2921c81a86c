"""Order statistics for groups too large for a window function, which sorts each group in a single task.

Each operator splits a group into ordered slices. Only the slice totals use a per-group window;
the rows themselves are processed per slice.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.operators.joins import null_safe_join
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions

_WORD_BITS = 6
_WORDS_PER_SLICE_BITS = 16


def positions(
    subset_df: DataFrame, df: DataFrame, group_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each ``subset_df`` row's 1-based position within its group in ``df``, ordered by ``id_col``.

    IDs must be integers that are unique within a group. They are packed into 64-bit bitmaps, so up to
    64 rows are shuffled as a single record.
    """
    word_index = F.shiftright(id_col, _WORD_BITS).alias("_word")
    bit_index = F.pmod(id_col, F.lit(1 << _WORD_BITS)).cast("int")
    bitmaps = (
        df.groupBy(group_col, word_index)
        .agg(F.bit_or(_shift_left(1, bit_index)).alias("_bits"))
        .withColumns(
            {
                "_n": F.bit_count("_bits"),
                "_slice": F.shiftright("_word", _WORDS_PER_SLICE_BITS),
            }
        )
    )
    cumulative = _with_cumulative_counts(bitmaps, [group_col], ["_word"]).select(
        group_col, "_word", "_bits", "_before"
    )
    rank_in_word = F.bit_count(
        F.col("_bits").bitwiseAND(F.bitwise_not(_shift_left(-1, bit_index)))
    )
    return (
        subset_df.select("*", word_index)
        .join(cumulative, [group_col, "_word"])
        .select(
            *subset_df.columns, (F.col("_before") + rank_in_word + 1).alias(output_col)
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in the given sort order."""
    sliced = stage(
        df.repartitionByRange(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_n": F.lit(1)}
        )
    )
    return _with_cumulative_counts(sliced, [], order_by).select(
        *df.columns, F.col("_before").alias(output_col)
    )


def compute_running_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its inclusive running sum per group. ``order_col`` must have no ties."""
    partitioned = df.withColumn("_n", F.col(value_col)).repartitionByRange(
        *keys, order_col
    )
    cumulative = _with_cumulative_counts(
        stage(partitioned.withColumn("_slice", F.spark_partition_id())),
        keys,
        [order_col],
    )
    return cumulative.withColumn(value_col, F.col("_before") + F.col("_n")).select(
        *df.columns
    )


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per key and one column per named quantile ``q``, with the value at rank ``ceil(n * q)``.

    ``histogram`` holds the frequency of each value in ``value_col``. Its range partitions serve as slices,
    and are staged because their boundaries are determined by sampling.
    """
    partitioned = histogram.select(
        *keys, value_col, F.col(count_col).alias("_n")
    ).repartitionByRange(*keys, value_col)
    sliced = stage(partitioned.withColumn("_slice", F.spark_partition_id()))

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_rank = (F.col("_before") + F.col("_n")) * q.denominator >= F.col(
            "_total"
        ) * q.numerator
        return F.min(F.when(reaches_rank, F.col(value_col)))

    cumulative = _with_cumulative_counts(sliced, keys, [value_col])
    return cumulative.groupBy(*keys).agg(
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items())
    )


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], rate_denominator: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(size / rate_denominator)`` distinct rows from each stratum.

    Selects the rows with the lowest hashes, so the sample depends only on the data and the seed. Adds
    ``stratum_size`` and ``n_drawn``.
    """
    slice_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    sliced = df.distinct().withColumns(
        {
            "_lot": row_hash,
            "_slice": F.shiftright(row_hash, 64 - slice_bits),
            "_n": F.lit(1),
        }
    )
    sample_size = F.ceil(F.col("_total") / rate_denominator)
    return (
        _with_cumulative_counts(
            sliced,
            strata_cols,
            ["_lot", *df.columns],
            wanted=F.col("_before") < sample_size,
        )
        .filter(F.col("_before") < sample_size)
        .select(
            *df.columns,
            F.col("_total").alias("stratum_size"),
            sample_size.alias("n_drawn"),
        )
    )


def _with_cumulative_counts(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    wanted: Column | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of the weights ``_n`` as ``_before``, and the group total as ``_total``.

    ``_slice`` must be non-decreasing in ``order_by``. Slices whose first row fails ``wanted`` are pruned.
    """
    group_window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_n").alias("_n"))
        .select(
            *keys,
            "_slice",
            (F.sum("_n").over(group_window.orderBy("_slice")) - F.col("_n")).alias(
                "_before"
            ),
            F.sum("_n").over(group_window).alias("_total"),
        )
    )
    if wanted is not None:
        offsets = offsets.filter(wanted)
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(sliced, offsets, [*keys, "_slice"]).withColumn(
        "_before", F.col("_before") + F.sum("_n").over(slice_window) - F.col("_n")
    )


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), n_bits)
