"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from lakeferry.llm.groups import join_lookup
from lakeferry.llm.scratch import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row. Neighbours are aggregated with `min`, so no single task collects all edges of a
    high-degree node.
    """
    endpoints = input_edges.columns
    edges = materialize(
        _normalize_edges(
            input_edges.select(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
            )
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def merge_components(
    components: DataFrame, new_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Update `components` with new edges, iterating over only the affected roots rather than all their nodes."""
    partly_resolved = with_roots(
        new_edges.toDF("node", "other"), components
    ).selectExpr("other AS node", "root AS first")
    merged_roots = connected_components(
        with_roots(partly_resolved, components).select("first", "root"), materialize
    )
    members = with_roots(
        components.selectExpr("node AS member", "root AS node"), merged_roots
    )
    return materialize(merged_roots.union(members.select("member", "root")))


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`."""
    return join_lookup(df, components, "node").withColumn(
        "root", coalesce("root", "node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node <> root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark optimizes a skewed join only if both sides come directly from a shuffle, hence the hint.
    return edges.groupBy("node").agg(F.min("root").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return _normalize_edges(
        edges.join(min_neighbours, "root", "left").select(
            "node", coalesce("least", "root").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return _normalize_edges(
        joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")
    )
