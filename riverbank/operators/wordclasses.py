"""Answers about the shared-word graph's neighbourhoods without building all its edges.

Intervals with the same words have the same neighbours, so they form one class.  Links are
found between classes only, and how many intervals a class has weighs the counts.  However
many intervals repeat one word list, they cost a single class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.wordgraph import SALT_BUCKET, shared_word_pairs
from riverbank.session import spread


def _word_set(vertices: DataFrame) -> DataFrame:
    return vertices.select("id", "n_words", F.array_sort(F.array_distinct("words")).alias("words"))


def word_classes(vertices: DataFrame) -> DataFrame:
    """Intervals with equal sets of words and equal ``n_words``: ``id, words, n_words, members``.

    A class is named by its smallest interval.
    """
    groups = _word_set(vertices).groupBy("words", "n_words")
    return groups.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members")).select("id", "words", "n_words", "members")


def linked_classes(classes: DataFrame, bucket: int = SALT_BUCKET) -> DataFrame:
    """Every unordered pair of different classes that share a word: structs ``one, two``."""
    return shared_word_pairs(classes, bucket, ("id", "n_words", "members"))


def class_neighbours(classes: DataFrame, bucket: int = SALT_BUCKET) -> DataFrame:
    """For each class with a link, the neighbours of any of its intervals: ``id, n_neighbors, neighbor_words``.

    ``neighbor_words`` adds up the neighbours' word counts.
    """
    both = F.array(F.struct(F.col("one.id").alias("id"), F.col("two").alias("other")), F.struct(F.col("two.id").alias("id"), F.col("one").alias("other")))
    across = linked_classes(classes, bucket).select(F.inline(both)).select("id", F.col("other.members").alias("n"), F.col("other.n_words").alias("size"))
    within = classes.where((F.col("members") > 1) & (F.size("words") > 0)).select("id", F.col("members") - 1, "n_words")
    return across.union(within).groupBy("id").agg(
        F.sum("n").alias("n_neighbors"), F.sum(F.col("n") * F.col("size")).alias("neighbor_words")
    )


def interval_neighbours(vertices: DataFrame) -> DataFrame:
    """Neighbours of every linked interval: ``id, n_words, n_neighbors, neighbor_words``."""
    classes = word_classes(vertices)
    found = classes.join(class_neighbours(classes), "id").select("words", "n_words", "n_neighbors", "neighbor_words")
    return _word_set(vertices).join(spread(found), ["words", "n_words"]).select("id", "n_words", "n_neighbors", "neighbor_words")


def most_popular_interval(vertices: DataFrame) -> DataFrame:
    """The interval with most neighbours, ties to more words, then the smallest id: ``id, n_neighbors, n_words``."""
    classes = word_classes(vertices)
    found = classes.select("id", "n_words").join(class_neighbours(classes), "id").select("id", "n_neighbors", "n_words")
    return found.orderBy(F.desc("n_neighbors"), F.desc("n_words"), "id").limit(1)


def larger_source_edges(vertices: DataFrame) -> DataFrame:
    """One row: ``n_edges`` whose source has more words than its target."""
    sizes_differ = F.col("one.n_words") != F.col("two.n_words")
    pairs = linked_classes(word_classes(vertices)).where(sizes_differ)
    return pairs.agg(F.coalesce(F.sum(F.col("one.members") * F.col("two.members")), F.lit(0)).alias("n_edges"))


def edge_count(vertices: DataFrame) -> DataFrame:
    """One row: ``n_edges`` of the graph, both directions counted."""
    classes = word_classes(vertices)
    linked = classes.select("id", "members").join(class_neighbours(classes), "id")
    return linked.agg(F.coalesce(F.sum(F.col("members") * F.col("n_neighbors")), F.lit(0)).alias("n_edges"))
