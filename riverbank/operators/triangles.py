"""Triangles of a graph, and how closely each vertex's neighbours are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.components import normalised_edges
from riverbank.session import cut_lineage, spread


def neighbour_counts(pairs: DataFrame) -> DataFrame:
    """Neighbours of every vertex over distinct undirected pairs ``(a, b)``: ``id, n_neighbors``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbors"))


def triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Every triangle once, as ``low, mid, high`` by number of neighbours.

    Edges point from the vertex with fewer neighbours to the one with more, so each vertex
    starts at most ``sqrt(2 * edges)`` of them, a hub hardly any.  Two edges from one vertex
    are a triangle if an edge joins their ends.
    """
    end = lambda name: spread(degrees).select(F.col("id").alias(name), F.struct("n_neighbors", "id").alias(f"{name}_rank"))
    ranked = pairs.join(end("a"), "a").join(end("b"), "b")
    pointed = cut_lineage(ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")))
    open_ended = pointed.select("low", F.col("high").alias("mid")).join(pointed, "low").where(F.col("mid") < F.col("high"))
    closing = pointed.select(F.col("low").alias("mid"), "high")
    found = open_ended.join(closing, ["mid", "high"])
    return found.select(F.col("low.id").alias("low"), F.col("mid.id").alias("mid"), F.col("high.id").alias("high"))


def clustering(edges: DataFrame) -> DataFrame:
    """Triangles and clustering of every vertex of a directed edge table ``src, dst``.

    Returns ``id, n_neighbors, n_triangles, clustering``; direction, repeats and self-loops
    don't matter.  ``clustering`` is the share of pairs of neighbours that are linked, 0 with
    fewer than two neighbours.
    """
    pairs = cut_lineage(normalised_edges(edges))
    degrees = neighbour_counts(pairs)
    corners = triangles(pairs, degrees).select(F.explode(F.array("low", "mid", "high")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    # Vertices that only link to themselves have no neighbours.
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    filled = ids.join(degrees, "id", "left").join(counts, "id", "left").fillna(0, ["n_neighbors", "n_triangles"])
    n = F.col("n_neighbors")
    share = F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).otherwise(F.lit(0.0))
    return filled.select("id", "n_neighbors", "n_triangles", share.alias("clustering"))
