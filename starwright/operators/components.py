"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from starwright.operators.lookup import lookup
from starwright.sources.scratch import Scratch


def star_edges(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Build edges to each group's minimum member (``parent``) from every other member (``node``).

    The edge count is linear in the group size, whereas connecting all pairs would be quadratic.
    """
    bounds = df.groupBy(group_col).agg(
        F.min(member_col).alias("parent"), F.max(member_col).alias("last")
    )
    parents = bounds.filter(col("parent") < col("last")).drop("last")
    edges = lookup(df, parents, group_col, "inner").select(
        col(member_col).alias("node"), "parent"
    )
    return edges.filter(col("node") != col("parent")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the minimum node of its component. That root node has no output row.

    ``edges`` must be distinct, with ``parent`` less than ``node``. The same holds for the result.
    """
    edges = scratch.keep(edges)
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges), profile=edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup(edges, min_parents, "parent").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    new_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = lookup(edges, min_parents, "node", profile=profile)
    return joined.select(
        new_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "end", "id")
    has_parent = bool_or(col("end") == "node")
    node_status = endpoints.groupBy("id").agg(
        (has_parent & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
