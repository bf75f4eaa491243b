"""Connected components by alternating large-star and small-star contraction.

Plain min-label propagation needs as many rounds as the graph is deep.  The large-star /
small-star scheme (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, "Connected
Components in MapReduce and Beyond", SoCC 2014) needs O(log^2 n) rounds and keeps the
edge set no larger than the input.  Edges are kept normalised as ``(a, b)`` with
``a < b``.

* large-star: every node ``u`` links each larger neighbour to ``m(u)``, the smallest of
  ``u`` and its neighbours;
* small-star: every node ``u`` links itself and its smaller neighbours to the smallest of
  them.

When every edge ``(a, b)`` has a root ``a`` (never a ``b``) and every ``b`` has one root,
each component is a star centred on its smallest id, and that id is the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.session import cut_lineage, drop_checkpoint, spread


def normalised_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(a, b)`` pairs with ``a < b``; self-loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of each node to the node's smallest neighbour or itself."""
    smaller = edges.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    smaller = spread(smaller)
    return (
        edges.join(smaller, F.col("a") == F.col("u"), "left")
        .select(F.coalesce(F.col("m"), F.col("a")).alias("a"), F.col("b"))
        .distinct()
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    joined = edges.join(spread(smallest), "b")
    return (
        joined.where(F.col("a") != F.col("m"))
        .select(F.col("m").alias("a"), F.col("a").alias("b"))
        .unionByName(smallest.select(F.col("m").alias("a"), F.col("b")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every ``b`` has exactly one ``a`` and no ``a`` is also a ``b``.

    One aggregation over node roles: a node fails when it is the child of two edges, or
    the child of one and the parent of another.
    """
    roles = edges.select(F.col("a").alias("node"), F.lit(0).alias("child")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("child"))
    )
    per_node = roles.groupBy("node").agg(
        F.sum("child").alias("parents"), F.count(F.lit(1)).alias("edges")
    )
    broken = (F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("edges") > 1))
    return per_node.where(broken).isEmpty()


def star_labels(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Converged star edges ``(a, b)``: ``b`` belongs to the component labelled ``a``.

    Each round (a large-star then a small-star step) is written to the checkpoint folder.
    Raises ``RuntimeError`` if the contraction has not converged after ``max_rounds``;
    unconverged labels are never returned.
    """
    # A round leaves a star forest unchanged, so the first round runs without a check.
    current, written = normalised_edges(edges), None
    for _ in range(max_rounds):
        current = cut_lineage(small_star(large_star(current)))
        if written:
            drop_checkpoint(written)
        written = current
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every vertex ``id`` with the smallest id of its component: ``id, component``.

    ``vertices`` holds an ``id`` column and may include isolated vertices, which label
    themselves; ``edges`` holds ``src, dst`` and is treated as undirected.
    """
    stars = star_labels(edges, max_rounds)
    return vertices.select("id").join(stars, F.col("id") == F.col("b"), "left").select(
        "id", F.coalesce(F.col("a"), F.col("id")).alias("component")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """Vertices per component: ``component, size``."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest_component_size(components: DataFrame) -> DataFrame:
    """One row: ``size`` of the largest component (no row when there are no vertices)."""
    return component_sizes(components).agg(F.max("size").alias("size")).where(F.col("size").isNotNull())
