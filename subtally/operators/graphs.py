"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is checkpointed to scratch storage, so query plans stay short and a lost executor costs at most one
iteration. Only the final result is retained. High-degree nodes are handled by partial aggregation and
`join_dimension`, so a node's full adjacency list is never collected in one place.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from subtally.operators.frames import union_all
from subtally.operators.joins import join_dimension
from subtally.sources.scratch import materialize, scratch_scope


def find_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Add each node's `root` and `depth` using pointer jumping.

    `nodes` is a forest with one row per `node`. `parent` is null for a root, and otherwise a struct of
    the parent's `node` column and optionally its other columns; `root` has the same fields. Each iteration
    replaces every unresolved node's pointer with its target's pointer, doubling the distance covered.
    """
    with scratch_scope(nodes.sparkSession) as checkpoint:
        return materialize(
            _traverse_to_roots(checkpoint(nodes), node, parent, checkpoint)
        )


def _traverse_to_roots(
    nodes: DataFrame,
    node: str,
    parent: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    self_pointer = struct(*nodes.schema[parent].dataType.names)
    roots = nodes.filter(isnull(parent)).withColumns(
        {"root": self_pointer, "depth": lit(0)}
    )
    unresolved = nodes.filter(isnotnull(parent)).withColumns(
        {"root": col(parent), "depth": lit(1), "_arrived": lit(False)}
    )
    resolved_dfs = []
    while not unresolved.isEmpty():
        pointers = union_all([*resolved_dfs, unresolved]).select(
            col(node).alias("_next"),
            struct("root", "depth", "_arrived").alias("_above"),
        )
        keyed_nodes = unresolved.withColumn("_next", col("root")[node])
        updated_nodes = checkpoint(
            join_dimension(
                keyed_nodes, pointers, "_next", "left", spread_by=node
            ).select(
                *nodes.columns,
                coalesce("_above.root", "root").alias("root"),
                (col("depth") + coalesce("_above.depth", lit(0))).alias("depth"),
                coalesce("_above._arrived", lit(True)).alias("_arrived"),
            )
        )
        resolved_dfs.append(updated_nodes.filter("_arrived"))
        unresolved = updated_nodes.filter(~col("_arrived"))
    return union_all([roots, *resolved_dfs]).drop("_arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) pairs for a two-column edge list, omitting the smallest node of each component.

    That smallest node is the component ID. Uses the alternating large-star and small-star algorithm
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increases
    the number of edges.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    with scratch_scope(edges.sparkSession) as checkpoint:
        oriented_edges = checkpoint(
            oriented_edges.filter(col("high") != col("low")).distinct()
        )
        while not _is_star_forest(oriented_edges):
            oriented_edges = checkpoint(
                _small_star(checkpoint(_large_star(oriented_edges)))
            )
        return materialize(oriented_edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_dimension(edges, min_neighbours, "low", "left", spread_by="high")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(
        edges, _min_neighbours(edges), "high", "inner", spread_by="low"
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
