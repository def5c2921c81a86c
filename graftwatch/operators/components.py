"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is an
aggregation and a join, so adjacency lists are never materialized, and the number of edges
never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.joins import join_skewed
from graftwatch.scratch import stage


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build ``(high, low)`` edges from each node to its group's minimum, connecting the group without all pairs."""
    group_bounds = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_last")
    )
    multi_node_groups = group_bounds.filter(F.col("low") != F.col("_last")).drop(
        "_last"
    )
    distinct_members = members.select(
        *group_cols, F.col(node_col).alias("high")
    ).distinct()
    joined = join_skewed(
        distinct_members, multi_node_groups, group_cols, key_source=members
    )
    return joined.filter(F.col("high") != F.col("low")).select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, using each component's minimum node as its ID.

    The minimum nodes themselves and isolated nodes are omitted.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    current_edges = stage(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = stage(_small_star(stage(_large_star(current_edges))))
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Add the component label (its minimum node) and component size to ``nodes``, which must be distinct."""
    members = connected_components(edges).toDF(node_col, label_col)
    sizes = members.groupBy(label_col).agg((F.count("*") + 1).alias(size_col))
    labelled = join_skewed(members, sizes, [label_col]).unionByName(
        sizes.withColumn(node_col, F.col(label_col))
    )
    return nodes.join(labelled, node_col, "left").withColumns(
        {
            label_col: F.coalesce(label_col, node_col),
            size_col: F.coalesce(size_col, F.lit(1)),
        }
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(
        edges.distinct(), _find_min_neighbours(edges), ["high"], key_source=edges
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
