"""Mix sources to target weights using hash-based document sampling.

A source's target is met by repeating all its documents for a number of full epochs, plus one extra copy of those
whose hash is below a threshold. The threshold comes from a histogram of word counts by source and hash bucket.
Only the bucket containing the target is subdivided, repeatedly, until it holds one document. Documents are never
sorted, and large sources are aggregated map-side before the shuffle.

Mixes for different budgets are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import sum_where
from graftwatch.llm.columns import doc_id, row_struct, word_count
from graftwatch.operators.joins import null_safe_join, join_skewed
from graftwatch.operators.ranking import add_row_numbers
from graftwatch.operators.rows import union_all
from graftwatch.scratch import stage, stage_and_count

MAX_EPOCHS = 3

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, source, size, lot)`` for every row, materialised so that the texts are scanned only once.

    ``size`` is the word count, or 0 for null text. ``lot`` is a sampling hash of the id and text, so rows that
    match on both are sampled together. A null source is treated as its own source. Other columns are ignored.
    """
    return stage(
        docs.select(
            doc_id(), _source_column(), word_count(F.col("text")).alias("size"), _lot()
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    numbered_sources = add_row_numbers(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("number") % len(weight_cycle)).cast("int"),
    )
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute ``(budget, source, source_size, target, epochs, threshold)`` from ``compute_document_sizes`` output.

    Each budget is allocated to sources in proportion to ``weight``. Targets are capped at ``max_epochs`` times the
    source size; the excess is redistributed, and is dropped only if all sources are capped. Multiple weights for a
    source are summed, and a source without a positive weight gets a target of 0. The sampled word count differs
    from the target by at most half the size of the document at the threshold, which is included on a tie.

    Args:
        budgets: Mix sizes, as multiples of the total corpus size.
    """
    source_weights = weights.groupBy(_source_column()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        null_safe_join(source_sizes, source_weights, ["source"], "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    targets = union_all(
        _allocate_targets(sources, budget, max_epochs) for budget in set(budgets)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remaining_words = F.col("target") - epochs * F.col("source_size")
    return _find_thresholds(
        sizes, targets.withColumns({"epochs": epochs, "wanted": remaining_words})
    )


def with_copy_counts(df: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add the planned ``source_size``, ``target`` and ``copies`` to a DataFrame with ``source`` and ``lot``."""
    joined = join_skewed(df, plan.filter(F.col("budget") == budget), ["source"])
    n_copies = F.col("epochs") + (F.col("lot") < F.col("threshold")).cast("long")
    return joined.select(*df.columns, "source_size", "target", n_copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Repeat each row as many times as the plan specifies, preserving all columns.

    Sources that are missing from the plan or contain no words are dropped.
    """
    docs_with_counts = with_copy_counts(
        docs.select(row_struct(), _source_column(), _lot()), plan, budget
    )
    return docs_with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _lot() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_id(), "text"), 64 - _SAMPLING_HASH_BITS
    ).alias("lot")


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until no new source hits its cap."""
    weight = F.col("weight")
    max_words = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            sum_where(max_words, is_capped),
            sum_where(weight, ~is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = F.least(weight * words_per_weight, max_words.cast("double"))
    return sources.select(
        F.lit(float(budget)).alias("budget"),
        "source",
        "source_size",
        target.alias("target"),
    )


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target, find the hash threshold that samples the ``wanted`` number of words from its source."""
    output_columns = [column for column in targets.columns if column != "wanted"]
    is_unresolved = F.col("threshold").isNull()
    zero = F.lit(0).cast("long")
    plan = targets.withColumns(
        {"prefix": zero, "threshold": F.when(F.col("wanted") <= 0, zero)}
    )
    candidates = sizes.filter(F.col("size") > 0).select("source", "size", "lot")
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright("lot", shift)
        histogram = candidates.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"),
            F.when(F.min("lot") == F.max("lot"), F.min("lot")).alias("only_lot"),
        )
        buckets = histogram.withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
        preceding_words = F.sum("words").over(
            Window.partitionBy("budget", "source").orderBy("bucket")
        ) - F.col("words")
        boundaries = (
            null_safe_join(buckets, plan.filter(is_unresolved), ["source", "prefix"])
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
        )
        threshold = F.col("only_lot") + (2 * F.col("wanted") >= F.col("words")).cast(
            "long"
        )
        refined_plan = boundaries.select(
            *output_columns,
            "wanted",
            F.col("bucket").alias("prefix"),
            threshold.alias("threshold")
        )
        plan, n_unresolved = stage_and_count(
            plan.filter(~is_unresolved).unionByName(refined_plan), is_unresolved
        )
        if not n_unresolved:
            break
        boundary_buckets = plan.filter(is_unresolved).select("source", "prefix")
        boundary_docs = join_skewed(
            candidates.withColumn("prefix", bucket),
            boundary_buckets,
            ["source", "prefix"],
            "semi",
        )
        candidates = stage(boundary_docs.drop("prefix"))
    return plan.select(*output_columns, "threshold")
