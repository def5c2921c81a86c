"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

The index is partitioned into shards of bounded size. Within a shard, each component is quantized to one of a few
levels, and a posting segment lists the rows with a given level in a given dimension. For a query, a segment's
impact is its level times the query's component. Segments are added to per-row accumulators in descending order
of absolute impact, until upper bounds on the remaining impacts and quantization errors prune all but a few
candidates. Those candidates are rescored exactly.

Each task processes one shard and one block of queries, and emits only ``k`` rows per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.llm.words import slice_by_size
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions

COMPONENTS_PER_SHARD = 1 << 19
QUERIES_PER_BLOCK = 1024
QUANTIZATION_LEVELS = 31

# Pruning passes per query and shard, and the fraction of rows remaining at which exact rescoring takes over.
_N_BOUND_CHECKS = 8
_RESCORE_FRACTION = 1 / 16
# Safety margin, well above the relative error of double-precision sums.
_FLOAT_MARGIN = 1e-9

_INDEX_SCHEMA = (
    "shard int, ids array<long>, vectors array<long>, errors array<double>, "
    "dimensions array<long>, levels array<double>, segments array<array<int>>"
)


def quantize_embeddings(embeddings_df: DataFrame, scale: float) -> DataFrame:
    """Return distinct ``(vec_id, vector)`` rows, quantizing each ``embedding`` component x to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is large enough
    that a score could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < (1 - _FLOAT_MARGIN) * 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).distinct()


def build_index(
    vectors_df: DataFrame, components_per_shard: int = COMPONENTS_PER_SHARD
) -> DataFrame:
    """Index the output of ``quantize_embeddings``. The result has one row per shard and can be saved as a table."""
    n_rows, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_shards = max(1, ceil(n_rows * (width or 1) / components_per_shard))
    sharded_df = vectors_df.select(
        "vec_id", "vector", _hash_bucket("vec_id", n_shards).alias("shard")
    )
    return stage(sharded_df.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA))


def search_top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``(query_id, rank, vec_id, score)``.

    ``queries_df`` is the output of ``quantize_embeddings``. Rows with the query's own id are excluded, and ties are
    broken by ascending ``vec_id``. All rows are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. Queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    max_shard_id = index_df.agg(F.zeroifnull(F.max("shard"))).first()[0]
    n_blocks = max(1, ceil(queries_df.count() / queries_per_block))
    shards_df = index_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    blocks_df = queries_df.select(
        "vec_id",
        "vector",
        _hash_bucket("vec_id", n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(max_shard_id))).alias("shard"),
    )
    # An explicit partition count stops AQE from coalescing these partitions based on their byte size.
    n_partitions = get_shuffle_partitions(index_df.sparkSession)
    left, right = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (shards_df, blocks_df)
    )
    candidates_df = left.cogroup(right).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class IndexShard:
    """A searchable in-memory shard, deserialized from one row of the index."""

    def __init__(self, row: pa.Table) -> None:
        self.ids, vectors, self._errors, self._dimensions, self._levels = (
            row[name][0].values.to_numpy()
            for name in ("ids", "vectors", "errors", "dimensions", "levels")
        )
        self.vectors = vectors.reshape(len(self.ids), -1)
        segments = row["segments"][0].values
        self._sizes = segments.value_lengths().to_numpy()
        self._segments = np.split(
            segments.flatten().to_numpy().astype(np.intp), np.cumsum(self._sizes)
        )

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the shard's top ``k`` rows."""
        rows = self.possible_members(query, np.flatnonzero(self.ids != query_id), k)
        ids = self.ids[rows]
        scores = self.vectors[rows] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def possible_members(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the candidates left after pruning ``rows`` whose score upper bound rules out the top ``k``."""
        impacts = query[self._dimensions] * self._levels
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        sizes = self._sizes[order]
        # Initialize each accumulator with the Cauchy-Schwarz upper bound on its quantization error.
        accumulators = self._errors * np.linalg.norm(query)
        for chunk in slice_by_size(sizes, sizes.sum() // _N_BOUND_CHECKS + 1):
            if len(rows) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
            current, remaining = order[chunk], order[chunk.stop :]
            postings = np.concatenate(
                [self._segments[segment] for segment in current.tolist()]
            )
            accumulators += np.bincount(
                postings, np.repeat(impacts[current], sizes[chunk]), len(self.ids)
            )

            max_remaining_impacts = np.zeros(len(query))
            np.maximum.at(
                max_remaining_impacts, self._dimensions[remaining], impacts[remaining]
            )
            partial_scores = accumulators[rows]
            top_k_rows = rows[np.argpartition(partial_scores, -k)[-k:]]
            rows = rows[
                partial_scores + max_remaining_impacts.sum()
                >= (self.vectors[top_k_rows] @ query).min()
            ]
        return rows


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    vectors = _to_padded_matrix(rows["vector"], 1)
    step = max(1.0, np.abs(vectors).max() / QUANTIZATION_LEVELS)
    levels = np.rint(vectors / step).astype(np.int64)
    errors = np.linalg.norm(
        vectors - levels * step, axis=1
    ) + _FLOAT_MARGIN * np.linalg.norm(vectors, axis=1)

    row_idx, dim_idx = np.nonzero(levels)
    segment_keys = (
        dim_idx * (2 * QUANTIZATION_LEVELS + 1)
        + levels[row_idx, dim_idx]
        + QUANTIZATION_LEVELS
    )
    segments, sizes = np.unique(segment_keys, return_counts=True)
    dimensions, shifted_levels = np.divmod(segments, 2 * QUANTIZATION_LEVELS + 1)
    postings = row_idx[np.argsort(segment_keys, kind="stable")].astype(np.int32)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "vectors": [vectors.ravel()],
            "errors": [errors],
            "dimensions": [dimensions],
            "levels": [(shifted_levels - QUANTIZATION_LEVELS) * step],
            "segments": pa.array(
                [np.split(postings, np.cumsum(sizes))[:-1]],
                pa.list_(pa.list_(pa.int32())),
            ),
        }
    )


def _search_shard(index_row: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(index_row) and len(queries):
        shard = IndexShard(index_row)
        width = shard.vectors.shape[1]
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_padded_matrix(queries["vector"], width)
        ):
            ids, scores = shard.best(query_id, query[:width], k)
            results.append(np.vstack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
