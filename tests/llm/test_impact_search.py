import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from graftwatch.definitions import load_sql_definition
from graftwatch.llm import queries
from graftwatch.llm.impact_search import (
    IndexShard,
    build_index,
    quantize_embeddings,
    search_top_k,
)
from tests.support import assert_rows, make_df


def make_vectors_df(spark, rows):
    embeddings = make_df(spark, "vec_id long, embedding array<double>", rows)
    return quantize_embeddings(
        embeddings.withColumns(
            {name: F.lit("other") for name in ("vector", "shard", "score")}
        ),
        256,
    )


def brute_force_top_k(rows, query_ids, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in query_ids:
        neg_scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(vec_id, rng.normal(size=12).tolist()) for vec_id in range(600)]
    rows += [(vec_id, rows[0][1]) for vec_id in range(600, 900)]
    rows += [
        (900, []),
        (910, [0.0] * 12),
        (920, [-0.001]),
        (930, [1.0] * 20),
        (940, [1e6] * 12),
        rows[1],
    ]
    invalid_rows = [
        (None, [9.0]),
        (950, None),
        (960, [None, 1.0]),
        (970, [math.nan]),
        (980, [-math.inf]),
        (990, [1e30]),
    ]
    vectors = make_vectors_df(spark, rows + invalid_rows)
    actual = search_top_k(
        build_index(vectors, 6000),
        vectors.filter("vec_id % 10 = 0"),
        5,
        queries_per_block=30,
    )
    assert_rows(actual, brute_force_top_k(rows, range(0, 950, 10), 5))


def test_pruning_leaves_few_candidates_and_retains_true_top_k(spark):
    rng = np.random.default_rng(2)
    shard = IndexShard(
        build_index(
            make_vectors_df(spark, enumerate(rng.normal(size=(2000, 32)).tolist()))
        ).toArrow()
    )
    for query in rng.integers(-200, 200, size=(50, 32)):
        candidates = shard.possible_members(query, np.arange(2000), 5)
        assert (
            set(np.argsort(shard.vectors @ query)[-5:]) <= set(candidates)
            and len(candidates) <= 125
        )


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    for rows in ([(0, [1.0]), (1, [-1.0])], [(0, [])], []):
        vectors = make_vectors_df(spark, rows)
        assert_rows(
            search_top_k(build_index(vectors), vectors, 5),
            brute_force_top_k(rows, dict(rows), 5),
        )


def test_query_matches_sql_definition(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(load_sql_definition("nearest_vectors")).fetchall()
    assert_rows(queries.nearest_vectors(spark, corpus_dir), expected)
