"""A Katz backoff language model, trained on a full corpus and stored in sharded tables.

No n-gram is pruned. Training runs from the lowest order to the highest, since backoff weights depend on
lower-order probabilities. Scoring runs in reverse: each token's longest n-gram is looked up in its shard, and
if it is unseen, the context's backoff weight is applied and the lookup falls back to the next lower order. The
probability mass discounted from the unigrams is the probability of an unknown token.

Texts are encoded as token codes once. Their n-grams take several times that space, so they are generated and
shuffled in passes ("waves"), each covering a range of shards. The tasks that aggregate the counts also write the
model's tables.

A model folder contains the ``vocabulary`` table, plus ``order-<n>/head`` and ``order-<n>/shards`` for each order.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.llm import backoff
from graftwatch.llm.backoff import (
    N_COUNT_CLASSES,
    SharedTables,
    ShardLookup,
    ShardRouter,
)
from graftwatch.llm.columns import doc_id, text_bytes
from graftwatch.llm.shards import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    filter_to_pass,
    coalesce_blocks,
    map_batches,
    map_shards,
    map_shuffle_pass,
    pack_block,
    build_padded_batch,
    unpack_blocks,
    unpack_block,
    plan_shuffle_passes,
)
from graftwatch.llm.vocabulary import (
    LEXICON_SIZE,
    Lexicon,
    Vocabulary,
    compute_additive_smoothing_terms,
    count_tokens,
    encode_texts,
    iter_encoded_blocks,
)
from graftwatch.llm.words import Batches
from graftwatch.operators.rows import union_all
from graftwatch.scratch import (
    stage,
    create_temp_folder,
    transient_scratch,
    transient_shuffles,
)
from graftwatch.session import get_shuffle_partitions

TOKENS_PER_SHARD = 1_250_000
MIN_TOKENS_PER_WAVE = 4 * TOKENS_PER_SHARD
# An n-gram is hot if its count exceeds this fraction of a shard's tokens, so there are at most four per shard.
HOT_FRACTION = 0.25
# A text has at most one partial score per token, and usually far fewer, so summing them needs fewer tasks.
_PARTITIONS_PER_REDUCER = 8
_MAX_SHARDS_PER_TASK = 8
# Saved with the model. Loading tables with a different sharding scheme would produce incorrect scores.
_FORMAT_VERSION = 2

# Block kinds, ordered so that a task receives a shard's tables before its lookup requests.
_GRAMS, _CONTEXTS, _VISITORS, _GAINS = range(4)

_COUNT_STATS_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "hot_gram": pa.list_(pa.int64()),
        "n": pa.int64(),
        "total": pa.int64(),
        "covered": pa.float64(),
    }
)
_TABLES_SCHEMA = pa.unify_schemas([BLOCK_SCHEMA, _COUNT_STATS_SCHEMA])
_SCORES_SCHEMA = pa.schema({"key": pa.int64(), "score": pa.float64()})

LookupHandler = Callable[[ShardLookup, Iterable[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class OrderTables:
    """The shared and sharded tables for one n-gram order."""

    head: SharedTables
    shards: DataFrame

    def serve(
        self,
        requests: DataFrame,
        wave: range,
        visit: LookupHandler,
        schema: pa.Schema = BLOCK_SCHEMA,
        per_task: int = 1,
    ) -> DataFrame:
        """Co-partition request blocks with the shard tables of one pass and stream them through ``visit``."""
        return map_shuffle_pass(
            self.shards.unionByName(requests),
            wave,
            partial(_serve_lookups, self.head, visit),
            schema,
            per_task,
        )


@dataclass(frozen=True)
class KatzModel:
    vocabulary: Vocabulary
    orders: list[OrderTables]


def train_model(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    lexicon_size: int = LEXICON_SIZE,
) -> KatzModel:
    """Train on the full ``text`` of every row. Null text is treated as empty, and rows are not deduplicated.

    Args:
        order: Maximum n-gram length.
        folder: A new output folder for the model. Defaults to a session-scoped temporary folder.
        lexicon_size: Number of tokens that get short codes. Affects speed and storage, not the model.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    spark = docs.sparkSession
    folder = folder or create_temp_folder(spark, "katz")
    with transient_shuffles(spark), transient_scratch():
        count_tokens(docs).write.parquet(f"{folder}/vocabulary")
        vocabulary = Vocabulary.of(
            spark.read.parquet(f"{folder}/vocabulary"), lexicon_size
        )
        encoded = stage(encode_texts(docs.select(text_bytes()), vocabulary.lexicon))
        orders = _train_orders(encoded, vocabulary, order, folder)
    _write_row(
        spark,
        f"{folder}/settings",
        order=order,
        lexicon_size=lexicon_size,
        layout=_FORMAT_VERSION,
    )
    return KatzModel(vocabulary, orders)


def load_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model saved by ``train_model``."""
    settings = spark.read.parquet(f"{folder}/settings").first()
    if settings.asDict().get("layout") != _FORMAT_VERSION:
        raise ValueError(
            f"The model in {folder} has another layout of its tables. Train it again"
        )
    vocabulary = Vocabulary.of(
        spark.read.parquet(f"{folder}/vocabulary"), settings.lexicon_size
    )
    return KatzModel(
        vocabulary,
        [
            _read_order_tables(spark, f"{folder}/order-{n + 1}")
            for n in range(settings.order)
        ],
    )


def score_documents(
    docs: DataFrame, model: KatzModel, pseudo_count: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the model's log10 probability of the full text and is always finite. ``base_score`` is a unigram
    baseline with additive smoothing by ``pseudo_count``. A null or empty text contains only the end token. A model
    trained on an empty corpus has an empty vocabulary and scores 0. Rows with a null or duplicate id are each
    scored on their own text. Other columns are ignored.
    """
    texts = _add_text_keys(docs)
    n_reducers = ceil(
        get_shuffle_partitions(docs.sparkSession) / _PARTITIONS_PER_REDUCER
    )
    with transient_shuffles(docs.sparkSession):
        encoded = stage(encode_texts(texts, model.vocabulary.lexicon))
        backoff_requests, partial_scores = None, []
        for length, order_tables in reversed(list(enumerate(model.orders, 1))):
            score_step = partial(
                _score_backoff_step,
                model.orders[length - 2].head.routing() if length > 1 else None,
                n_reducers,
            )
            pass_results, per_task = [], _shards_per_task(model.vocabulary, length)
            for wave in plan_shuffle_passes(
                order_tables.head.n_shards, _estimate_n_passes(model.vocabulary, length)
            ):
                emit_requests = partial(
                    _emit_lookup_requests, length, order_tables.head.routing(), wave
                )
                requests = (
                    map_batches(encoded, emit_requests)
                    if backoff_requests is None
                    else backoff_requests
                )
                pass_results.append(
                    stage(
                        order_tables.serve(
                            requests, wave, score_step, per_task=per_task
                        )
                    )
                )
            results = union_all(pass_results)
            partial_scores.append(results.where(F.col("kind") == _GAINS))
            backoff_requests = results.where(F.col("kind") == _VISITORS)
        baseline_terms = compute_additive_smoothing_terms(
            encoded, model.vocabulary, pseudo_count
        )
    scores = map_shards(
        union_all(partial_scores), n_reducers, _sum_partial_scores, _SCORES_SCHEMA
    )

    n_copies = F.count("n_tokens")
    totals = (
        union_all([baseline_terms, scores])
        .groupBy("key")
        .agg(
            n_copies.alias("copies"),
            F.max("doc_id").alias("doc_id"),
            *(
                (F.sum(name) / n_copies).cast("long").alias(name)
                for name in ("n_tokens", "n_known")
            ),
            *((F.sum(name) / n_copies).alias(name) for name in ("base_score", "score")),
        )
    )
    return totals.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "key", "copies"
    )


def _add_text_keys(docs: DataFrame) -> DataFrame:
    """Return ``(key, doc_id, text)``. Only identical rows share a key. Unique ids are preferred, as they pack best."""
    texts = docs.select(doc_id(), text_bytes())
    n_rows, n_ids = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return texts.withColumn(
        "key", F.col("doc_id") if n_rows == n_ids else F.xxhash64("doc_id", "text")
    )


def _estimate_n_passes(vocabulary: Vocabulary, length: int) -> int:
    """Return a pass count that keeps each pass's n-grams about the size of the tokens. Small corpora use fewer."""
    return max(min(length, vocabulary.n_tokens // MIN_TOKENS_PER_WAVE), 1)


def _shards_per_task(vocabulary: Vocabulary, length: int) -> int:
    """Return the number of shards per task. Several unigram shards fit in the space of one higher-order shard."""
    mean_token_count = vocabulary.n_tokens // max(vocabulary.n_distinct, 1)
    return max(min(mean_token_count, _MAX_SHARDS_PER_TASK), 1) if length == 1 else 1


def _train_orders(
    encoded: DataFrame, vocabulary: Vocabulary, order: int, folder: str
) -> list[OrderTables]:
    spark = encoded.sparkSession
    n_shards = max(
        get_shuffle_partitions(spark), ceil(vocabulary.n_tokens / TOKENS_PER_SHARD)
    )
    hot_count = HOT_FRACTION * vocabulary.n_tokens / n_shards
    frequent_tokens = vocabulary.table.where(F.col("count") > hot_count).toArrow()
    hot_tokens = np.append(
        backoff.START_TOKEN,
        vocabulary.lexicon.codes(frequent_tokens["token"].to_numpy()),
    )
    hot_contexts = np.full((0, 1), backoff.START_TOKEN)
    orders: list[OrderTables] = []
    for length in range(1, order + 1):
        path = f"{folder}/order-{length}"
        routing = ShardRouter(n_shards, hot_tokens, hot_contexts)
        for tables in _count_order_ngrams(
            encoded, vocabulary, orders, routing, hot_count
        ):
            tables.write.mode("append").parquet(f"{path}/shards")
        _write_shared_tables(
            spark,
            _estimate_shared_tables(spark.read.parquet(f"{path}/shards"), routing),
            path,
        )
        orders.append(_read_order_tables(spark, path))
        hot_contexts = np.hstack(
            [np.full((length, 1), backoff.START_TOKEN), orders[-1].head.grams[:-1]]
        )
    return orders


def _count_order_ngrams(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    lower_orders: list[OrderTables],
    routing: ShardRouter,
    hot_count: float,
) -> Iterator[DataFrame]:
    """Yield the ``_build_tables`` output for the order after ``lower_orders``, one DataFrame per shuffle pass."""
    if not lower_orders:
        yield map_batches(
            vocabulary.table,
            partial(_build_unigram_tables, vocabulary.lexicon, routing, hot_count),
            _TABLES_SCHEMA,
        )
        return
    lower_order = lower_orders[-1]
    length = len(lower_orders) + 1
    # The lexicon's unigram probabilities can be sent to every task, so most bigrams go directly to their own shard.
    lexicon_probs = (
        lower_order.head.unigram_probabilities(vocabulary.lexicon.counts)
        if length == 2
        else np.zeros(0)
    )
    assign_shards = partial(
        _assign_count_shards, routing, lower_order.head.routing(), len(lexicon_probs)
    )
    for wave in plan_shuffle_passes(
        routing.n_shards, _estimate_n_passes(vocabulary, length)
    ):
        partial_counts = map_batches(
            encoded, partial(_emit_ngram_counts, length, routing, assign_shards, wave)
        )
        yield lower_order.serve(
            partial_counts,
            wave,
            partial(_reduce_ngram_counts, routing, hot_count, lexicon_probs),
            _TABLES_SCHEMA,
        )


def _estimate_shared_tables(tables: DataFrame, routing: ShardRouter) -> SharedTables:
    """Build the shared tables from statistics aggregated across shards. Collects only a few rows per shard."""
    partial_stats = tables.where(F.col("shard").isNull())
    hot_contexts = routing.hot_contexts
    stats = np.zeros((3, hot_contexts.shape[1] + 1, N_COUNT_CLASSES))
    hot_grams = []
    for slot, hot_gram, *sums in (
        partial_stats.groupBy("slot", "hot_gram").sum("n", "total", "covered").collect()
    ):
        if hot_gram is None:
            stats[:, *divmod(slot, N_COUNT_CLASSES)] = sums
        else:
            hot_grams.append(hot_gram)
    n, total, lower_order_mass = stats
    discounts = backoff.compute_good_turing_discounts(n.sum(axis=0))
    contexts = backoff.build_context_table(
        hot_contexts,
        total[1:].sum(axis=1),
        n[1:] @ discounts,
        lower_order_mass[1:].sum(axis=1),
    )
    grams = np.array(sorted(hot_grams), np.int64).reshape(-1, len(hot_contexts) + 2).T
    return SharedTables(
        routing.n_shards, discounts, routing.hot_tokens, grams, contexts
    )


def _write_shared_tables(spark: SparkSession, head: SharedTables, path: str) -> None:
    _write_row(
        spark,
        f"{path}/head",
        n_shards=head.n_shards,
        given_up=head.given_up.tolist(),
        tokens=pack_block(head.tokens[None]),
        grams=pack_block(head.grams),
        contexts=pack_block(head.contexts),
    )


def _read_order_tables(spark: SparkSession, path: str) -> OrderTables:
    row = spark.read.parquet(f"{path}/head").first()
    head = SharedTables(
        row.n_shards,
        np.array(row.given_up),
        unpack_block(row.tokens)[0],
        unpack_block(row.grams),
        unpack_block(row.contexts),
    )
    return OrderTables(
        head,
        spark.read.parquet(f"{path}/shards")
        .where(F.col("shard").isNotNull())
        .select(BLOCK_SCHEMA.names),
    )


def _write_row(spark: SparkSession, path: str, **values: object) -> None:
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    spark.range(1, numPartitions=1).select(*columns).write.parquet(path)


def _serve_lookups(
    head: SharedTables, visit: LookupHandler, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tables: dict[int, list[np.ndarray]] = {_GRAMS: [], _CONTEXTS: []}
    for kind, group in groupby(unpack_blocks(batches), key=itemgetter(0)):
        blocks = (block for _, block in group)
        if kind == _VISITORS:
            yield from visit(
                ShardLookup(head, tables.pop(_GRAMS), tables.pop(_CONTEXTS)), blocks
            )
        else:
            tables[kind].extend(blocks)


def _build_unigram_tables(
    lexicon: Lexicon, routing: ShardRouter, hot_count: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Build unigram tables from the vocabulary. Lower-order probabilities are 0, as only unknown tokens back off."""
    blocks = (
        np.vstack([lexicon.codes(batch["token"].to_numpy()), batch["count"].to_numpy()])
        for batch in batches
    )
    for unigram_counts in coalesce_blocks(blocks, TOKENS_PER_SHARD):
        yield from _build_tables(
            routing,
            hot_count,
            backoff.sort_by_context(unigram_counts),
            np.zeros(unigram_counts.shape[1]),
        )


def _emit_ngram_counts(
    length: int,
    routing: ShardRouter,
    shards_of: Callable[[np.ndarray], np.ndarray],
    wave: range,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Emit n-gram counts for each block of texts, pre-aggregating potentially hot n-grams to limit shard skew."""
    for tokens, lengths, *_ in iter_encoded_blocks(batches):
        grams = backoff.ngrams(tokens, lengths, length)
        grams, shards = filter_to_pass(grams, shards_of(grams), wave)
        counts = np.ones(len(shards), np.int64)
        hot_candidates = routing.may_be_hot(grams)
        _, first_indices, n = np.unique(
            backoff.compute_ngram_keys(grams.take(hot_candidates, axis=1)),
            return_index=True,
            return_counts=True,
        )
        counts[hot_candidates[first_indices]] = n
        yield partition_into_blocks(
            np.vstack([grams, counts]),
            shards,
            _VISITORS,
            without=np.delete(hot_candidates, first_indices),
        )


def _assign_count_shards(
    routing: ShardRouter, shorter: ShardRouter, n_listed: int, grams: np.ndarray
) -> np.ndarray:
    """Route an n-gram to its own shard if it ends in one of the first ``n_listed`` tokens, else to its suffix's."""
    if not n_listed:
        return shorter.shard_of(grams[1:], salt=grams)
    shards = routing.shard_of(grams)
    rare_indices = _find_unlisted_tokens(grams[-1], n_listed)
    shards[rare_indices] = shorter.shard_of(
        grams[1:, rare_indices], salt=grams[:, rare_indices]
    )
    return shards


def _find_unlisted_tokens(tokens: np.ndarray, n_listed: int) -> np.ndarray:
    return np.flatnonzero(tokens.view(np.uint64) > n_listed)


def _reduce_ngram_counts(
    routing: ShardRouter,
    hot_count: float,
    listed: np.ndarray,
    shorter: ShardLookup,
    blocks: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum the n-gram counts that ``_assign_count_shards`` routed to one shard and build their tables."""
    ngram_counts = backoff.sort_by_context(
        reduce(_merge_counts, coalesce_blocks(blocks, 3 * TOKENS_PER_SHARD // 2), None)
    )
    if not len(listed):
        return _build_tables(
            routing, hot_count, ngram_counts, shorter.probability(ngram_counts[1:-1])
        )
    probabilities = listed.take(ngram_counts[-2] - 1, mode="clip")
    rare_indices = _find_unlisted_tokens(ngram_counts[-2], len(listed))
    probabilities[rare_indices] = shorter.probability(ngram_counts[1:-1, rare_indices])
    return _build_tables(routing, hot_count, ngram_counts, probabilities)


def _merge_counts(counted: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    rows = rows if counted is None else np.hstack([counted, rows])
    grams, group_ids = backoff.factorize_ngrams(rows[:-1])
    return np.vstack([grams, np.bincount(group_ids, rows[-1]).astype(np.int64)])


def _build_tables(
    routing: ShardRouter, hot_count: float, counted: np.ndarray, shorter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram and context blocks for each shard, plus rows with a null shard for the shared tables.

    Args:
        counted: The n-grams with their total counts.
        shorter: The lower-order probability of each n-gram's suffix.
    """
    counts = counted[-1]
    shards = routing.shard_of(counted[:-1])
    starts = backoff.find_run_starts(counted[:-2])
    contexts = np.vstack(
        [
            counted[:-2].take(starts, axis=1),
            np.add.reduceat(shorter, starts).view(np.int64),
        ]
    )
    hot_context_ids = routing.hot_number(contexts[:-1])
    yield _aggregate_count_stats(
        np.repeat(hot_context_ids, np.diff(starts, append=len(counts))), counts, shorter
    )
    is_hot = counts > hot_count
    if is_hot.any():
        yield build_padded_batch(_TABLES_SCHEMA, hot_gram=counted[:, is_hot].T.tolist())
    for blocks in (
        partition_into_blocks(counted, shards, _GRAMS, is_hot),
        partition_into_blocks(contexts, shards[starts], _CONTEXTS, hot_context_ids > 0),
    ):
        yield build_padded_batch(
            _TABLES_SCHEMA, **dict(zip(BLOCK_SCHEMA.names, blocks.columns))
        )


def _aggregate_count_stats(
    hot_context_ids: np.ndarray, counts: np.ndarray, shorter: np.ndarray
) -> pa.RecordBatch:
    """Aggregate n-grams by count class: first for all non-hot contexts combined, then for each hot context."""
    slots = hot_context_ids * N_COUNT_CLASSES + backoff.count_class(counts)
    n, total, lower_order_mass = (
        np.bincount(slots, weights) for weights in (None, counts, shorter)
    )
    used_slots = np.flatnonzero(n)
    return build_padded_batch(
        _TABLES_SCHEMA,
        slot=used_slots,
        n=n[used_slots],
        total=total[used_slots].astype(np.int64),
        covered=lower_order_mass[used_slots],
    )


def _emit_lookup_requests(
    length: int, routing: ShardRouter, wave: range, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for tokens, lengths, keys, _ in iter_encoded_blocks(batches):
        grams = backoff.ngrams(tokens, lengths, length)
        text_keys = np.repeat(keys.to_numpy(), lengths)
        yield partition_into_blocks(
            *filter_to_pass(
                [*grams, text_keys], routing.shard_of(grams, salt=text_keys[None]), wave
            ),
            _VISITORS,
        )


def _score_backoff_step(
    shorter: ShardRouter | None,
    n_adders: int,
    tables: ShardLookup,
    blocks: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Run one backoff step, yielding partial scores per text and lower-order lookup requests for unseen n-grams."""
    for rows in coalesce_blocks(blocks, TOKENS_PER_SHARD // 4):
        factors = tables.probability(rows[:-1])
        unseen_indices = np.flatnonzero(factors == 0)
        backoff_rows = rows.take(unseen_indices, axis=1)
        factors[unseen_indices] = tables.backoff_weight(backoff_rows[:-2])
        starts = backoff.find_run_starts(rows[-1:])
        partial_scores = np.vstack(
            [
                rows[-1, starts],
                np.add.reduceat(np.log10(factors), starts).view(np.int64),
            ]
        )
        yield partition_into_blocks(
            partial_scores,
            backoff.assign_hash_shards(partial_scores[:1], n_adders),
            _GAINS,
        )
        if shorter is not None:
            yield partition_into_blocks(
                backoff_rows[1:],
                shorter.shard_of(backoff_rows[1:-1], salt=backoff_rows[-1:]),
                _VISITORS,
            )


def _sum_partial_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
    for keys, partial_scores in coalesce_blocks(
        (block for _, block in unpack_blocks(batches)), TOKENS_PER_SHARD
    ):
        group_ids, unique_keys = pd.factorize(keys)
        yield pa.record_batch(
            [unique_keys, np.bincount(group_ids, partial_scores.view(np.float64))],
            _SCORES_SCHEMA,
        )
