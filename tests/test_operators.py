"""Test the skew-resistant operators against brute-force reference results."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from graftwatch.operators import joins, rows
from graftwatch.operators.components import with_components
from graftwatch.operators.grouping import get_latest_records
from graftwatch.operators.hierarchy import find_roots, sum_subtrees
from graftwatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    join_skewed,
    left_join_many_to_many,
)
from graftwatch.operators.ranking import (
    stratified_sample,
    compute_exact_quantiles,
    positions,
)
from graftwatch.operators.reshape import crosstab
from tests.support import assert_rows, make_df, session_settings, collect_tuples

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_partition_share(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = make_df(spark, "key string, b int", [(None, 10), ("x", 30), ("x", 31)])
    assert_rows(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 10), ("", 2, None), ("x", 3, 30), ("x", 3, 31)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    left_df = make_df(
        spark, "key int, id int", [((None, 0, i % 300)[i % 3], i) for i in range(3000)]
    )
    right_df = make_df(
        spark,
        "key int, label int",
        [(None, 1), (0, 1), (0, 2), *((key, 3) for key in range(1, 400, 2))],
    )
    assert_rows(
        join_skewed(left_df, right_df, ["key"], how),
        collect_tuples(null_safe_join(left_df, right_df, ["key"], how)),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    ids_df = spark.range(20_000, numPartitions=64)
    skewed_df = ids_df.withColumns(
        {"key": F.greatest("id", F.lit(10_000)), "version": F.lit(1)}
    )
    lookup_df = spark.range(20_000).toDF("key")
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            largest_partition_share(null_safe_join(skewed_df, lookup_df, ["key"])) > 0.5
        )
        assert (
            largest_partition_share(join_skewed(skewed_df, lookup_df, ["key"])) < 0.25
        )
        assert (
            largest_partition_share(
                join_skewed(skewed_df.drop("id"), lookup_df, ["key"])
            )
            < 0.25
        )
        assert (
            largest_partition_share(get_latest_records(skewed_df, ["key"], "version"))
            < 0.25
        )


def test_left_join_distributes_right_side_hot_key(spark):
    # The keys (1, null) and (null, 1) have the same hash, but only the first has matching rows on the right.
    left_df = make_df(
        spark, "a int, b int", [(1, None), (None, 1), *((i, 0) for i in range(300))]
    )
    right_rows = [(1, None, i) if i % 2 else (i, 0, i) for i in range(4000)]
    right_df = make_df(spark, "a int, b int, id int", right_rows)
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = left_join_many_to_many(left_df, right_df, ["a", "b"])
        assert_rows(
            joined_df,
            collect_tuples(null_safe_join(left_df, right_df, ["a", "b"], "left")),
        )
        assert largest_partition_share(joined_df) < 0.35


def test_lookup_table_over_size_limit_is_not_broadcast(
    spark, no_broadcast, monkeypatch, capsys
):
    def get_plan() -> str:
        spark.range(10).join(broadcast_if_small(spark.range(1000)), "id").explain()
        return capsys.readouterr().out

    assert "Broadcast" in get_plan()
    monkeypatch.setattr(joins, "CATALOGUE_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_plan()


def test_long_ranges_are_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_CHUNK", 7)
    ranges_df = make_df(
        spark,
        "name string, first long, last long",
        [("a", 3, 30), ("b", 5, 5), ("c", None, None)],
    )
    expected = [*(("a", number) for number in range(3, 31)), ("b", 5), ("c", None)]
    assert_rows(rows.expand_ranges(ranges_df, "first", "last", "number"), expected)


def test_crosstab_distinguishes_total_row_from_row_named_total(spark):
    cells = [("Total", "Herz", 1), (None, None, 2), (None, "Darm", 4)]
    counts_df = make_df(spark, "center string, organ string, n long", cells)
    expected = [
        ("Total", False, 1, 0, 1),
        (None, False, 0, 6, 6),
        ("Total", True, 1, 6, 7),
    ]
    assert_rows(crosstab(counts_df, "center", "organ", ["Herz"]), expected)
    assert_rows(
        crosstab(counts_df.limit(0), "center", "organ", ["Herz"]),
        [("Total", True, 0, 0, 0)],
    )


def test_positions_of_dense_sparse_and_extreme_ids(spark):
    rng = random.Random(1)
    ids = {
        *range(-70, 200),
        *(rng.randrange(2**40) for _ in range(200)),
        -(2**63),
        2**63 - 1,
    }
    all_rows = [(rng.randrange(3), row_id) for row_id in ids]
    sampled_rows = rng.sample(all_rows, 150)
    schema = "g int, id long"
    actual_df = positions(
        make_df(spark, schema, sampled_rows),
        make_df(spark, schema, all_rows),
        "g",
        "id",
        "no",
    )
    assert_rows(
        actual_df,
        [(g, i, sum(h == g and j <= i for h, j in all_rows)) for g, i in sampled_rows],
    )


def test_exact_quantiles(spark):
    rng = random.Random(2)
    sizes = {None: 1, "a": 4, "b": 1001}
    groups = {
        key: sorted(rng.choice([0, rng.randrange(500)]) for _ in range(n))
        for key, n in sizes.items()
    }
    histogram = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    fractions = {"q1": Fraction(1, 4), "q3": Fraction(3, 4), "top": Fraction(1)}
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        actual_df = compute_exact_quantiles(
            make_df(spark, "key string, x int, n long", histogram),
            ["key"],
            "x",
            "n",
            fractions,
        )
    expected = [
        (key, *(xs[math.ceil(len(xs) * q) - 1] for q in fractions.values()))
        for key, xs in groups.items()
    ]
    assert_rows(actual_df, expected)


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    sizes = {None: 1, "a": 20, "b": 21, "c": 10_000}
    population = [
        (stratum, row_id) for stratum, size in sizes.items() for row_id in range(size)
    ]

    def draw_sample(records, seed=0):
        return sorted(
            collect_tuples(
                stratified_sample(
                    make_df(spark, "s string, id int", records), ["s"], 20, seed
                )
            ),
            key=str,
        )

    sampled_rows = draw_sample(population)
    assert {stratum: size for stratum, _, size, _ in sampled_rows} == sizes
    assert Counter(stratum for stratum, *_ in sampled_rows) == {
        None: 1,
        "a": 1,
        "b": 2,
        "c": 500,
    }
    assert (
        215
        < sum(stratum == "c" and row_id < 5000 for stratum, row_id, *_ in sampled_rows)
        < 285
    )
    assert draw_sample(population[::-1] + population[:500]) == sampled_rows
    assert draw_sample(population, seed=1) != sampled_rows


def test_get_latest_records(spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice([None, 0, rng.randrange(900)]),
            rng.choice([None, None, 1, 2]),
            rng.randrange(4),
        )
        for _ in range(3000)
    ]
    latest_versions = {
        key: max(version or 0 for other_key, version, _ in records if other_key == key)
        for key, _, _ in records
    }
    expected = {row for row in records if (row[1] or 0) == latest_versions[row[0]]}
    assert_rows(
        get_latest_records(
            make_df(spark, "key int, version int, x int", records), ["key"], "version"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def forest() -> dict:
    """Map (scope, node) to parent for a long chain, a wide star, a cycle with a tail, a self-loop and random edges."""
    rng = random.Random(4)
    parents = {("chain", node): node - 1 for node in range(40)}
    parents |= {(None, node): 0 if node else None for node in range(300)}
    parents |= {
        ("ring", node): (node + 1) % 4 if node < 4 else node - 1 for node in range(12)
    } | {("self", 0): 0}
    return parents | {
        ("random", node): rng.choice([None, *range(25)]) for node in range(20)
    }


def get_ancestor_path(forest: dict, scope: str | None, node: int) -> list[int] | None:
    path = [node]
    while (scope, forest[scope, path[-1]]) in forest:
        path.append(forest[scope, path[-1]])
        if len(path) > len(forest):
            return None
    return path


def test_find_roots(spark, no_broadcast, forest):
    edges_df = make_df(
        spark,
        "scope string, node int, parent int",
        [(*key, parent) for key, parent in forest.items()],
    )
    paths = {key: get_ancestor_path(forest, *key) for key in forest}
    expected = [
        (*key, path[-1], len(path) - 1) if path else (*key, None, None)
        for key, path in paths.items()
    ]
    assert_rows(
        find_roots(edges_df, ["scope"]).select("scope", "node", "root.node", "depth"),
        expected,
    )


def test_sum_subtrees(spark, forest):
    weighted_nodes = [
        (scope, node, parent, node + 1) for (scope, node), parent in forest.items()
    ]
    edges_df = make_df(
        spark, "scope string, node int, parent int, x int", weighted_nodes
    )
    totals = Counter()
    for scope, node in forest:
        totals.update(
            {
                (scope, ancestor): node + 1
                for ancestor in get_ancestor_path(forest, scope, node) or []
            }
        )
    assert_rows(
        sum_subtrees(edges_df, ["x"], ["scope"]),
        [(*key, total) for key, total in totals.items()],
    )


def test_connected_components_of_shuffled_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (199, 100),
    ]
    nodes_df = make_df(spark, "node int", zip([*range(40), *range(100, 200), 300, 301]))
    components = [range(40), range(100, 200), [300], [301]]
    expected = [
        (node, min(members), len(members)) for members in components for node in members
    ]
    assert_rows(
        with_components(
            nodes_df, "node", make_df(spark, "a int, b int", edges), "first", "size"
        ),
        expected,
    )
