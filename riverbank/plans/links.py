"""Follower-graph queries over ``edge_lines(line)``: edge tables, profiles and PageRank jobs.

The PageRank jobs set rejected lines aside (counted, with their text) instead of
failing, rank the graph, and write a text report of one line per ranked vertex to a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.operators import graph as gops
from riverbank.operators import ranking
from riverbank.operators.reach import bow_tie
from riverbank.operators.triangles import clustering
from riverbank.session import scratch_path
from riverbank.sources.edges import (
    numeric_edge_flags,
    parse_numeric_edges,
    parse_text_edges,
    store_edges,
    text_edge_flags,
)
from riverbank.sources.files import rank_report, read_table, write_text_report


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def link_edges_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-keyed edges, one per accepted line, repeats kept; rejected lines lie in the same folder."""
    return store_edges(text_edge_flags(_lines(spark, tables_dir)), scratch_path(spark, "link-edges-text")).edges


def link_edges_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit-keyed edges, comments and blanks skipped; rejected lines lie in the same folder."""
    return store_edges(numeric_edge_flags(_lines(spark, tables_dir)), scratch_path(spark, "link-edges-numeric")).edges


def _text_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_text_edges(_lines(spark, tables_dir)).edges


def _numeric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_numeric_edges(_lines(spark, tables_dir)).edges


def link_distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct text-keyed edges, self-loops kept."""
    return gops.distinct_edges(_text_edges(spark, tables_dir))


def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct neighbours and out-degree of every text-keyed source."""
    return gops.adjacency_lists(_text_edges(spark, tables_dir))


def link_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id that is a source or target of the numeric edge list."""
    return gops.edge_vertices(_numeric_edges(spark, tables_dir))


def link_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every vertex of the multigraph, 0 for sinks."""
    return gops.out_degrees(_numeric_edges(spark, tables_dir))


def link_transition_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each multigraph edge weighted by one over its source's out-degree."""
    return gops.transition_weights(_numeric_edges(spark, tables_dir))


def link_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the numeric follower graph."""
    return gops.numeric_graph_profile(numeric_edge_flags(_lines(spark, tables_dir)))


@dataclass
class RankJobResult:
    """Output of a PageRank job: the ranks, the lines set aside, and the report folder."""

    ranks: DataFrame
    rejected: DataFrame
    n_rejected: int
    report_path: str


def run_join_rank_job(
    spark: SparkSession,
    lines: DataFrame,
    iterations: int = 20,
    partitions: int | None = None,
    cache: bool = False,
    report_style: str = "sentence",
    report_path: str | None = None,
) -> RankJobResult:
    """Parse text-keyed edges, run the join PageRank and write its text report."""
    parsed = store_edges(text_edge_flags(lines), scratch_path(spark, "link-edges-text"))
    n_rejected = parsed.rejected.count()
    ranks = ranking.pagerank_join(parsed.edges, iterations=iterations, partitions=partitions, cache=cache)
    path = report_path or scratch_path(spark, "link-rank-report")
    write_text_report(rank_report(ranks, report_style), path)
    return RankJobResult(ranks, parsed.rejected, n_rejected, path)


def run_pregel_rank_job(
    spark: SparkSession,
    lines: DataFrame,
    max_supersteps: int = 20,
    report_path: str | None = None,
) -> RankJobResult:
    """Parse numeric edges, run the message-passing PageRank and write ``id<TAB>rank`` lines."""
    parsed = store_edges(numeric_edge_flags(lines), scratch_path(spark, "link-edges-numeric"))
    n_rejected = parsed.rejected.count()
    ranks = ranking.pagerank_pregel(parsed.edges, max_supersteps=max_supersteps)
    path = report_path or scratch_path(spark, "link-rank-report")
    write_text_report(rank_report(ranks, "tab"), path)
    return RankJobResult(ranks, parsed.rejected, n_rejected, path)


def link_rank_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join PageRank, 20 rounds, links kept on disk in the session's shuffle partition count."""
    return run_join_rank_job(spark, _lines(spark, tables_dir)).ranks


def link_rank_join_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join PageRank with links and ranks hash-partitioned alike into 20 partitions."""
    return run_join_rank_job(spark, _lines(spark, tables_dir), partitions=20).ranks


def link_rank_join_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join PageRank with the partitioned link table kept in memory across rounds."""
    return run_join_rank_job(spark, _lines(spark, tables_dir), cache=True).ranks


def link_rank_pregel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-passing PageRank over the multigraph, at most 20 supersteps."""
    return run_pregel_rank_job(spark, _lines(spark, tables_dir)).ranks


def link_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join PageRank job's text report, read back: one ``<id> has rank: <rank>.`` line per vertex."""
    result = run_join_rank_job(spark, _lines(spark, tables_dir), cache=True)
    return spark.read.text(result.report_path).withColumnRenamed("value", "line")


def link_rank_pregel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message-passing PageRank job's text report, read back: ``<id><TAB><rank>`` lines."""
    result = run_pregel_rank_job(spark, _lines(spark, tables_dir))
    return spark.read.text(result.report_path).withColumnRenamed("value", "line")


def link_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every vertex of the numeric multigraph, repeats counted, 0 for sources only.

    Shows how concentrated the follower graph is on its hubs: the per-target sums of both
    PageRanks are combined map-side because of them.
    """
    return gops.in_degrees(_numeric_edges(spark, tables_dir))


def link_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of every vertex, and how closely its neighbours are linked to each other."""
    return clustering(_numeric_edges(spark, tables_dir))


def link_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph's core of vertices that all reach each other, and how every vertex stands to it."""
    return bow_tie(_numeric_edges(spark, tables_dir))
