"""Hierarchy traversal by pointer jumping, in O(log depth) iterations.

Both operators take a table with one row per ``node`` and its ``parent``, which is null or references another
node with the same ``scope`` columns. Traversal stops at a parent that is not in the table. Each iteration
doubles the jump distance of every unresolved node, and is staged so that its output survives executor loss.
If an iteration resolves no nodes, the remaining ones are in a cycle or descend from one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.joins import null_safe_join, join_skewed
from graftwatch.operators.rows import union_all
from graftwatch.scratch import stage_and_count


def find_roots(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``depth`` and ``root``, a struct of its root ancestor's non-scope columns.

    Both are null for nodes that are in a cycle or descend from one.
    """
    node_struct = F.struct(*(column for column in links.columns if column not in scope))
    is_active = F.col("_next").isNotNull()
    frontier, n_active = stage_and_count(
        links.withColumns(
            {
                "root": node_struct,
                "depth": F.lit(0).cast("long"),
                "_next": F.col("parent"),
            }
        ),
        is_active,
    )
    resolved: list[DataFrame] = []
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        ancestors = union_all([*resolved, frontier]).select(
            *scope,
            F.col("node").alias("_next"),
            F.struct("root", "depth", "_next").alias("_above"),
        )
        next_frontier = join_skewed(
            frontier.filter(is_active), ancestors, ["_next", *scope], "left"
        ).select(
            *links.columns,
            F.coalesce("_above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce(F.col("_above.depth") + 1, F.lit(0))).alias(
                "depth"
            ),
            F.col("_above._next").alias("_next"),
        )
        resolved.append(frontier.filter(~is_active))
        prev_n_active = n_active
        frontier, n_active = stage_and_count(next_frontier, is_active)

    return union_all([*resolved, frontier]).select(
        *links.columns,
        F.when(~is_active, F.col("root")).alias("root"),
        F.when(~is_active, F.col("depth")).cast("int").alias("depth"),
    )


def sum_subtrees(
    links: DataFrame, measures: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measures`` over each node and its descendants, omitting nodes in or descending from a cycle.

    In iteration k, a node propagates its partial sums to the ancestor 2^k levels up. Each measure reaches each
    ancestor exactly once, without materializing the transitive closure.
    """
    node_key = ["node", *scope]
    parent_key = ["parent", *scope]
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    is_active = F.col("parent").isNotNull()

    nodes, n_active = stage_and_count(
        links.select(*node_key, "parent", *measures), is_active
    )
    frontier = nodes.filter(is_active)
    all_contributions: list[DataFrame] = []
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        contributions = frontier.select(
            *scope, F.col("parent").alias("node"), *measures
        )
        ancestors = frontier.select(
            *scope, F.col("node").alias("parent"), F.col("parent").alias("_higher")
        )
        joined = join_skewed(frontier, ancestors, parent_key).drop("parent")
        partial_sums = (
            union_all([joined, contributions])
            .groupBy(*node_key)
            .agg(F.max("_higher").alias("parent"), *sum_exprs)
        )
        all_contributions.append(contributions)
        prev_n_active = n_active
        frontier, n_active = stage_and_count(partial_sums.filter(is_active), is_active)

    totals = (
        union_all([nodes.withColumn("_is_node", F.lit(True)), *all_contributions])
        .groupBy(*node_key)
        .agg(F.bool_or("_is_node").alias("_is_node"), *sum_exprs)
    )
    node_totals = totals.filter("_is_node").select(*scope, "node", *measures)
    return null_safe_join(node_totals, frontier.select(*node_key), node_key, "anti")
