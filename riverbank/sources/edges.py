"""Edge-list text: one ``src<sep>dst`` line per directed edge, ``<sep>`` spaces or tabs.

Two tokenisations are offered, because the link-ranking jobs use both:

* **text keys** – split on runs of spaces and tabs; the first two tokens are the ids as
  exact strings (``007`` and ``7`` differ); ``#`` lines are not special; a leading
  separator gives an empty first token; later tokens are ignored; fewer than two tokens
  is a rejected line;
* **numeric keys** – empty lines and ``#`` lines are skipped; the first two tokens must be
  base-10 64-bit integers (``007`` is 7), otherwise the line is rejected.

Rejected lines are returned beside the edges instead of failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.text import regex_tokens, strict_bigint

EDGE_SEPARATOR = "[ \t]+"


class ParsedEdges(NamedTuple):
    """Accepted edges and the raw text of the rejected lines."""

    edges: DataFrame
    rejected: DataFrame


def _tokens(line: Column) -> Column:
    return regex_tokens(line, EDGE_SEPARATOR)


def _once_per_line(lines: DataFrame, line: Column, parsed: Column) -> DataFrame:
    """``line`` and the fields of the ``parsed`` struct, which is evaluated once per line.

    The struct goes through ``inline`` (a generator): a filter on its fields cannot be
    pushed below a generator, where it would re-run the split and the integer checks.
    """
    return lines.select(line.alias("line"), F.inline(F.array(parsed)))


def text_edge_flags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its text-key parse: ``line, src, dst, accepted``."""
    tokens = _tokens(F.col(line_col))
    parsed = F.struct(
        F.get(tokens, 0).alias("src"),
        F.get(tokens, 1).alias("dst"),
        (F.size(tokens) >= 2).alias("accepted"),
    )
    return _once_per_line(lines, F.col(line_col), parsed)


def parse_text_edges(lines: DataFrame, line_col: str = "line") -> ParsedEdges:
    """Directed edges with string keys, one per accepted line, repeats kept."""
    flagged = text_edge_flags(lines, line_col)
    return ParsedEdges(
        flagged.where("accepted").select("src", "dst"),
        flagged.where(~F.col("accepted")).select("line"),
    )


def numeric_edge_flags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its numeric-key parse: ``line, src, dst, skipped, accepted``."""
    line = F.col(line_col)
    tokens = _tokens(line)
    skipped = (line == "") | line.startswith("#")
    parsed = F.struct(
        strict_bigint(F.get(tokens, 0)).alias("src"),
        strict_bigint(F.get(tokens, 1)).alias("dst"),
        skipped.alias("skipped"),
    )
    flagged = _once_per_line(lines, line, parsed)
    accepted = ~F.col("skipped") & F.col("src").isNotNull() & F.col("dst").isNotNull()
    return flagged.select("line", "src", "dst", "skipped", accepted.alias("accepted"))


def parse_numeric_edges(lines: DataFrame, line_col: str = "line") -> ParsedEdges:
    """Directed edges with 64-bit keys, skipping comments and blanks, repeats kept."""
    flagged = numeric_edge_flags(lines, line_col)
    return ParsedEdges(
        flagged.where("accepted").select("src", "dst"),
        flagged.where(~F.col("skipped") & ~F.col("accepted")).select("line"),
    )


def store_edges(flagged: DataFrame, path: str) -> ParsedEdges:
    """Parse once and keep the outcome in the new folder ``path``: edges and rejected lines.

    ``flagged`` comes from :func:`text_edge_flags` or :func:`numeric_edge_flags`.  The text
    is kept for rejected lines only, so what is read back later is the edges or, for the
    rejected lines, next to nothing.
    """
    if "skipped" in flagged.columns:
        flagged = flagged.where(~F.col("skipped"))
    text = F.when(~F.col("accepted"), F.col("line")).alias("line")
    flagged.select("src", "dst", "accepted", text).write.parquet(path)
    stored = flagged.sparkSession.read.parquet(path)
    return ParsedEdges(
        stored.where("accepted").select("src", "dst"),
        stored.where(~F.col("accepted")).select("line"),
    )


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines ``(line)`` of an edge-list text file or folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")
