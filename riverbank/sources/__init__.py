"""Readers that turn raw inputs into typed DataFrames, and simple sinks for reports."""

from riverbank.sources.edges import ParsedEdges, parse_numeric_edges, parse_text_edges, read_edge_lines
from riverbank.sources.files import preview, query_view, rank_report, read_parquet, read_table
from riverbank.sources.interactions import (
    INTERACTION_DDL,
    parse_interaction_lines,
    parse_watch_lists,
    read_interactions,
    rejected_interaction_lines,
)
from riverbank.sources.snapshots import disk_lines, net_lines, read_snapshot_files
from riverbank.sources.words import parse_vertex_words, read_vertex_words, with_dense_ids, with_line_numbers

__all__ = [
    "INTERACTION_DDL",
    "ParsedEdges",
    "disk_lines",
    "net_lines",
    "parse_interaction_lines",
    "parse_numeric_edges",
    "parse_text_edges",
    "parse_vertex_words",
    "parse_watch_lists",
    "preview",
    "query_view",
    "rank_report",
    "read_edge_lines",
    "read_interactions",
    "read_parquet",
    "read_snapshot_files",
    "read_table",
    "read_vertex_words",
    "rejected_interaction_lines",
    "with_dense_ids",
    "with_line_numbers",
]
