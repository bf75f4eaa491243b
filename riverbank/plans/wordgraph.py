"""Shared-word graph questions over ``interval_words(line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.operators import associations
from riverbank.operators import components as cops
from riverbank.operators import wordclasses as wc
from riverbank.operators import wordgraph as wg
from riverbank.operators.runs import runs
from riverbank.session import scratch_path
from riverbank.sources.files import read_table
from riverbank.sources.words import frequent_words, number_rows, parse_vertex_words, read_vertex_words, write_word_file


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals ``id, words, n_words``."""
    return parse_vertex_words(read_table(spark, tables_dir, "interval_words"))


def word_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word file read as vertices."""
    return vertices(spark, tables_dir)


def word_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of intervals sharing a word."""
    return wg.shared_word_edges(vertices(spark, tables_dir))


def word_graph_larger_source_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose source has more words than its target."""
    return wc.larger_source_edges(vertices(spark, tables_dir))


def word_graph_most_popular_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval with the most neighbours, ties to more words, then the smaller id."""
    return wc.most_popular_interval(vertices(spark, tables_dir))


def word_graph_avg_neighbor_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean word count of each linked interval's neighbours."""
    found = wc.interval_neighbours(vertices(spark, tables_dir))
    return found.select("id", (F.col("neighbor_words") / F.col("n_neighbors")).alias("avg_words"))


def word_graph_most_popular_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word over linked intervals."""
    return wg.most_popular_word(vertices(spark, tables_dir))


def word_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interval labelled with the smallest id of its component."""
    return wg.word_graph_components(vertices(spark, tables_dir))


def word_graph_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals per component, singletons included."""
    return cops.component_sizes(word_graph_components(spark, tables_dir))


def word_graph_largest_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the largest component."""
    return cops.largest_component_size(word_graph_components(spark, tables_dir))


def word_graph_top_word_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many linked intervals hold the most popular word."""
    return wg.top_word_vertex_count(vertices(spark, tables_dir))


def word_graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with both ends' word lists."""
    v = vertices(spark, tables_dir)
    return wg.triplets(v, wg.shared_word_edges(v))


def word_graph_linked_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals with at least one neighbour, with their words."""
    return wg.linked_vertices(vertices(spark, tables_dir))


def word_graph_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour and word counts of every linked interval."""
    return wc.interval_neighbours(vertices(spark, tables_dir)).select("id", "n_neighbors", "n_words")


def word_graph_neighbor_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted neighbour ids of every linked interval, the adjacency the counts come from."""
    return wg.neighbor_lists(wg.shared_word_edges(vertices(spark, tables_dir)))


def word_graph_isolated_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals that share no word with any other interval, with their words."""
    v = vertices(spark, tables_dir)
    return v.join(wg.linked_ids(v), "id", "left_anti").select("id", "words")


def word_graph_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over linked intervals."""
    return wg.word_counts(vertices(spark, tables_dir))


def word_graph_has_top_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked interval flagged by whether it holds the top word."""
    return wg.has_top_word(vertices(spark, tables_dir))


def word_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: vertices, edges, components, isolated, largest, top word."""
    v = vertices(spark, tables_dir)
    return wg.word_graph_profile(v, wg.word_graph_components(v), wc.edge_count(v))


def word_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word the longest stretch of consecutive intervals that hold it, ties to the first one."""
    streaks = runs(wg.word_postings(vertices(spark, tables_dir)), ["word"], "id", 1, 10_000)
    best = F.max(F.struct("n", (-F.col("first")).alias("back"))).alias("best")  # without repeats, n is a streak's length
    return streaks.groupBy("word").agg(best, F.sum("n").alias("n_intervals")).select(
        "word", (-F.col("best.back")).alias("first_interval"), (F.col("best.n") - F.col("best.back") - 1).alias("last_interval"), "n_intervals"
    )


def word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that at least two intervals share, and how far above chance they do."""
    return associations.word_associations(vertices(spark, tables_dir))


def interval_word_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word file made from raw posts and read back by line number, with each line's interval.

    Documents serve as the posts, ten ids to an interval.
    """
    posts = read_table(spark, tables_dir, "documents").select(F.floor(F.col("doc_id") / 10).alias("interval_no"), "text")
    folder = scratch_path(spark, "interval-words")
    frequent_words(posts).write.parquet(f"{folder}/words")
    found = spark.read.parquet(f"{folder}/words")
    write_word_file(found, f"{folder}/lines")
    lines = read_vertex_words(spark, f"{folder}/lines").select(F.col("id").alias("line_no"), "words")
    return lines.join(number_rows(found.select("interval_no"), "interval_no", "line_no"), "line_no").select("line_no", "interval_no", "words")
