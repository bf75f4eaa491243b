"""The shared-word graph over time intervals.

Vertices are intervals ``(id, words, n_words)``; two distinct intervals are linked, in
both directions and once per pair, when their word lists share a word.  Intervals with no
link are isolated.

Finding all pairs is the expensive step: it costs the sum of squared word frequencies.
It is done as an equi-join of word postings (never a Cartesian product) and only for the
questions that need the pairs themselves (triplets, neighbour lists); counts and averages
over neighbours come from :mod:`riverbank.operators.wordclasses`.
Questions that only need to know *whether* an interval is linked, or which component it
is in, use linear-size tables instead:

* an interval is linked iff one of its words is held by at least two intervals;
* components need only a star per word: every holder linked to the smallest holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.components import connected_components
from riverbank.operators.graph import one_row
from riverbank.session import spread


def word_postings(vertices: DataFrame) -> DataFrame:
    """Each (word, interval) holding once: ``word, id``."""
    return vertices.select(F.explode(F.array_distinct("words")).alias("word"), "id")


def word_holders(vertices: DataFrame) -> DataFrame:
    """Words held by at least two intervals, with their number of holders: ``word, holders``.

    Counted with partial aggregation, so a word held by a large share of all intervals
    costs one row per map task before the shuffle.
    """
    return (
        word_postings(vertices)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= 2)
    )


def shared_words(vertices: DataFrame) -> DataFrame:
    """Postings of the words held by at least two intervals: ``word, id``."""
    return word_postings(vertices).join(spread(word_holders(vertices).select("word")), "word", "left_semi")


# Holders of one word that meet in one join key: a word with more holders is split into
# ceil(holders / SALT_BUCKET) buckets, and every two buckets meet under a key of their own.
SALT_BUCKET = 1024


def shared_word_pairs(vertices: DataFrame, bucket: int = SALT_BUCKET, fields: tuple[str, ...] = ("id", "n_words")) -> DataFrame:
    """Every unordered pair of intervals that share a word, once: ``one, two``.

    Both are structs of ``fields``, which start with ``id``; ``one`` has the smaller id.  Words held by a single
    interval are dropped before the self-join, an equi-join on the word and on a pair of
    buckets of its holders; no key makes more than ``bucket`` squared pairs or so, however
    common its word is.
    """
    holders = word_holders(vertices).select("word", F.ceil(F.col("holders") / F.lit(bucket)).cast("int").alias("buckets"))
    interval = F.struct(*fields).alias("interval")
    postings = (
        vertices.select(F.explode(F.array_distinct("words")).alias("word"), interval)
        .join(spread(holders), "word")
        .select("word", "interval", (F.col("buckets") - 1).alias("last"), F.pmod(F.xxhash64("interval.id"), "buckets").cast("int").alias("own"))
    )
    # Of two different buckets the lower one is on the left, so that they meet once.
    left = postings.select(
        "word", F.col("own").alias("low"), F.explode(F.sequence("own", "last")).alias("high"), F.col("interval").alias("a")
    )
    right = postings.select(
        "word", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"), F.col("interval").alias("b")
    )
    return (
        left.join(right, ["word", "low", "high"])
        .where((F.col("low") < F.col("high")) | (F.col("a.id") < F.col("b.id")))
        .select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("two"))
        .distinct()
    )


def sized_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every pair with the ends' word counts: ``src, dst, src_n_words, dst_n_words``."""
    ends = F.array(F.struct(F.col("one").alias("s"), F.col("two").alias("d")), F.struct(F.col("two").alias("s"), F.col("one").alias("d")))
    return pairs.select(F.inline(ends)).select(
        F.col("s.id").alias("src"), F.col("d.id").alias("dst"), F.col("s.n_words").alias("src_n_words"), F.col("d.n_words").alias("dst_n_words")
    )


def shared_word_edges(vertices: DataFrame, bucket: int = SALT_BUCKET) -> DataFrame:
    """All ordered pairs of distinct intervals that share a word: ``src, dst``."""
    return sized_edges(shared_word_pairs(vertices, bucket)).select("src", "dst")


def linked_ids(vertices: DataFrame) -> DataFrame:
    """Ids of the intervals with at least one link: ``id``."""
    return shared_words(vertices).select("id").distinct()


def linked_vertices(vertices: DataFrame) -> DataFrame:
    """Intervals with at least one link, once each: ``id, words`` (line order, repeats kept)."""
    return vertices.join(linked_ids(vertices), "id", "left_semi").select("id", "words")


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with the word lists of both ends: ``src, dst, src_words, dst_words``."""
    src = vertices.select(F.col("id").alias("src"), F.col("words").alias("src_words"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("words").alias("dst_words"))
    return edges.join(src, "src").join(dst, "dst").select("src", "dst", "src_words", "dst_words")


def aggregate_neighbors(edges: DataFrame, *aggs) -> DataFrame:
    """Caller-supplied aggregates over the incoming :func:`sized_edges` of each vertex: ``id, ...``.

    The aggregates may use ``src_n_words`` (the neighbour's word count) and ``dst_n_words``
    (the vertex's own); vertices with no incoming edge have no row.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(*aggs)


def neighbor_counts(edges: DataFrame) -> DataFrame:
    """Neighbours and own word count of every linked interval: ``id, n_neighbors, n_words``."""
    return aggregate_neighbors(edges, F.count(F.lit(1)).alias("n_neighbors"), F.max("dst_n_words").alias("n_words"))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Sorted neighbour ids of every linked interval: ``id, neighbors, n_neighbors``.

    The graph is symmetric, so a vertex's neighbours are the sources of its incoming
    edges.  The list of a vertex is one row by definition: a word held by a large share of
    all intervals makes each of its holders' lists that long.
    """
    lists = edges.groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_list("src")).alias("neighbors"))
    return lists.select("id", "neighbors", F.size("neighbors").cast("long").alias("n_neighbors"))


def avg_neighbor_words(edges: DataFrame) -> DataFrame:
    """Mean word count of each linked interval's neighbours: ``id, avg_words``."""
    return aggregate_neighbors(edges, F.avg("src_n_words").cast("double").alias("avg_words"))


def larger_source_edge_count(pairs: DataFrame) -> DataFrame:
    """One row: ``n_edges`` whose source has strictly more words than its target.

    Of the two directions of a pair, one counts if the sizes differ.
    """
    return pairs.agg(F.count_if(F.col("one.n_words") != F.col("two.n_words")).cast("bigint").alias("n_edges"))


def most_popular_vertex(edges: DataFrame) -> DataFrame:
    """The interval with most neighbours, ties to more words, then the smallest id."""
    return neighbor_counts(edges).orderBy(F.desc("n_neighbors"), F.desc("n_words"), F.asc("id")).limit(1)


def word_counts(vertices: DataFrame) -> DataFrame:
    """Occurrences of each word over linked intervals, repeats in a line counted: ``word, n``."""
    return (
        linked_vertices(vertices)
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def most_popular_word(vertices: DataFrame) -> DataFrame:
    """One row ``word, n``: the most frequent word, ties to the smallest in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.  No row when
    nothing is linked.
    """
    return word_counts(vertices).orderBy(F.desc("n"), F.asc("word")).limit(1)


def _top_word_holders(vertices: DataFrame) -> DataFrame:
    """Ids of linked intervals holding the top word; every interval that holds it is linked."""
    top = F.broadcast(most_popular_word(vertices).select("word"))  # at most one row
    return word_postings(vertices).join(top, "word").select("id")


def vertex_has_word(vertices: DataFrame, word: str) -> DataFrame:
    """Every linked interval flagged 1 if its words include ``word``, else 0: ``id, has_word``."""
    return linked_vertices(vertices).select(
        "id", F.when(F.array_contains("words", F.lit(word)), 1).otherwise(0).cast("int").alias("has_word")
    )


def has_top_word(vertices: DataFrame) -> DataFrame:
    """Every linked interval flagged 1 if it holds the top word, else 0: ``id, has_word``."""
    holders = _top_word_holders(vertices).withColumn("hit", F.lit(1))
    return linked_ids(vertices).join(holders, "id", "left").select(
        "id", F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias("has_word")
    )


def top_word_vertex_count(vertices: DataFrame) -> DataFrame:
    """One row ``word, n_vertices``: the top word and how many linked intervals hold it."""
    top = most_popular_word(vertices).select("word")
    counts = _top_word_holders(vertices).agg(F.count(F.lit(1)).alias("n_vertices"))
    return one_row([top, counts], {"word": "string", "n_vertices": "bigint"}).where(F.col("word").isNotNull())


def word_star_edges(vertices: DataFrame) -> DataFrame:
    """A spanning star per shared word: each holder linked to the smallest holder.

    It connects exactly the same intervals as the full pair graph, with one edge per
    posting instead of one per pair.
    """
    postings = word_postings(vertices)
    centres = postings.groupBy("word").agg(F.min("id").alias("centre"))
    return (
        postings.join(spread(centres), "word")
        .where(F.col("id") != F.col("centre"))
        .select(F.col("centre").alias("src"), F.col("id").alias("dst"))
    )


def word_graph_components(vertices: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Every interval labelled by the smallest id of its component: ``id, component``."""
    return connected_components(vertices.select("id"), word_star_edges(vertices), max_rounds)


def word_graph_profile(vertices: DataFrame, components: DataFrame, edges: DataFrame) -> DataFrame:
    """One-row summary of the graph and its components; ``edges`` is a row with ``n_edges``."""
    comp = (
        components.groupBy("component")
        .agg(F.count(F.lit(1)).alias("size"))
        .agg(F.count(F.lit(1)).alias("n_components"), F.max("size").alias("largest_component"))
    )
    top = most_popular_word(vertices).select(F.col("word").alias("top_word"), F.col("n").alias("top_word_count"))
    profile = one_row(
        [
            vertices.agg(F.count(F.lit(1)).alias("n_vertices")),
            edges,
            comp,
            linked_ids(vertices).agg(F.count(F.lit(1)).alias("n_linked")),
            top,
        ],
        {
            "n_vertices": "bigint",
            "n_edges": "bigint",
            "n_components": "bigint",
            "n_linked": "bigint",
            "largest_component": "bigint",
            "top_word": "string",
            "top_word_count": "bigint",
        },
    )
    return profile.select(
        "n_vertices",
        "n_edges",
        "n_components",
        (F.col("n_vertices") - F.coalesce(F.col("n_linked"), F.lit(0))).alias("n_isolated"),
        "largest_component",
        "top_word",
        "top_word_count",
    )
