"""Near-duplicate detection with 64-bit SimHash fingerprints.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. The bits are split into
``radius + 2`` bands, and two fingerprints within the Hamming radius must match on at least two; see Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007). Fingerprints that match on a given pair of bands form a bucket,
which is searched with bit-sliced comparisons. A bucket too large for one task is split into tiles, and each pair of
tiles is searched independently, so no edge is missed. Each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graftwatch.llm.bit_slices import unpack_bits, find_pairs_within_radius
from graftwatch.llm.columns import doc_id, text_bytes, row_struct
from graftwatch.llm.words import Batches
from graftwatch.operators.components import connected_components
from graftwatch.operators.joins import broadcast_if_small, null_safe_join, join_skewed
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 4096
SEED = 42

_MIN_MATCHING_BANDS = 2
_ROWS_PER_SEARCH_BATCH = 50_000
_ROW_KEY = ["doc_id", "text_hash"]


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the ``text`` column: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is a single shingle, and a text with no words gives 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Rows are connected if their fingerprints differ in at most ``radius`` bits, and each connected component is a
    group. ``component_id`` is the group's smallest id, or null if all its ids are null. Null texts and texts with no
    words have fingerprint 0, which is matched like any other. Duplicate rows are kept and count towards the group
    size. Sharing an id does not connect rows. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and among rows with the
    same id and text an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, radius).filter(
        F.col("group_size") > 1
    )
    key_stats = members.groupBy(*_ROW_KEY).agg(
        F.bool_or("stays").alias("stays"), F.count("*").alias("n_rows")
    )
    duplicate_keys = stage(key_stats.filter(~F.col("stays") | (F.col("n_rows") > 1)))

    keyed_docs = docs.select(row_struct(), *_row_key_columns())
    deduplicated = _filter_by_row_keys(keyed_docs, duplicate_keys, "anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            _filter_by_row_keys(
                keyed_docs, repeated_canonical_keys, "semi"
            ).dropDuplicates(_ROW_KEY)
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges between distinct fingerprints, giving the same connected components as all pairs within ``radius``."""
    n_bands = radius + _MIN_MATCHING_BANDS
    if not _MIN_MATCHING_BANDS <= n_bands <= 64:
        raise ValueError(
            f"The radius must be from 0 to {64 - _MIN_MATCHING_BANDS}, not {radius}"
        )
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    bucket_masks = np.array(
        [sum(band_pair) for band_pair in combinations(band_masks, _MIN_MATCHING_BANDS)],
        np.uint64,
    ).view(np.int64)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in bucket_masks.tolist()
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )

    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    large_buckets = stage(tile_counts.filter(F.col("n_tiles") > 1))
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    tile_pairs = join_skewed(bucketed, large_buckets, ["bucket"], "left").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    candidates = tile_pairs.filter((n_tiles == 1) | (F.col("partner") != tile)).select(
        F.xxhash64(
            "bucket", F.least(tile, "partner"), F.greatest(tile, "partner")
        ).alias("search"),
        "fingerprint",
    )
    partitioned = candidates.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "search"
    )
    return partitioned.sortWithinPartitions("search", "fingerprint").mapInArrow(
        partial(_find_edges, radius), "high long, low long"
    )


def _row_key_columns() -> list[Column]:
    return [doc_id(), F.xxhash64(text_bytes()).alias("text_hash")]


def _filter_by_row_keys(df: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the row key, broadcasting ``row_keys`` if small enough to avoid shuffling the texts."""
    return null_safe_join(
        df, broadcast_if_small(row_keys.select(*_ROW_KEY)), _ROW_KEY, how
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key, fingerprint, group id and group size. ``stays`` marks the group's canonical row key."""
    fingerprinted = stage(
        docs.select(
            *_row_key_columns(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    edges = build_fingerprint_edges(
        stage(fingerprinted.select("fingerprint").distinct()), radius
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    joined = join_skewed(fingerprinted, roots, ["fingerprint"], "left")
    with_roots = stage(joined.withColumn("root", F.coalesce("root", "fingerprint")))

    sort_key = F.struct(F.col("doc_id").isNull(), *_ROW_KEY)
    groups = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    duplicate_groups = stage(groups.filter(F.col("group_size") > 1))
    canonical_key = F.coalesce("first", sort_key)
    return join_skewed(with_roots, duplicate_groups, ["root"], "left").select(
        *fingerprinted.columns,
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("stays"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little").tobytes(), "little", signed=True
    )


def _find_edges(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for search_keys, fingerprints in _iter_complete_buckets(batches):
        roots = np.arange(len(search_keys))
        bucket_ends = np.searchsorted(search_keys, search_keys, side="right")
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            roots = _union_sets(roots, left, right)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"high": fingerprints[is_non_root], "low": fingerprints[roots[is_non_root]]}
        )


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch the sorted rows so that no ``search`` key is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["search"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.shape[1] >= _ROWS_PER_SEARCH_BATCH:
            complete, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete
    yield buffer


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return every element's root, the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
