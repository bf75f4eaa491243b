"""Words that share more intervals than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.wordclasses import word_classes
from riverbank.session import spread


def word_associations(vertices: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of words that at least ``least`` intervals hold together: ``word_a, word_b, n_together, lift``.

    ``lift`` is how many times as many intervals hold both as would if the words were
    independent.  Intervals with equal words are counted as one class, and words of fewer
    than ``least`` intervals are left out before pairs are built inside each word list, so
    that the rare words of long lists make none.
    """
    classes = word_classes(vertices).select("id", "n_words", "members", "words")
    held = classes.select("id", "n_words", "members", F.explode("words").alias("word"))
    counts = held.groupBy("word").agg(F.sum("members").alias("n")).where(F.col("n") >= least)
    lists = held.join(spread(counts), "word").groupBy("id", "n_words", "members").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words"))
    firsts = lists.select("members", "words", F.posexplode("words").alias("place", "a"))
    later = F.slice("words", F.col("place") + 2, F.size("words"))
    pairs = firsts.select("members", "a", F.explode(later).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.sum("members").alias("n_together")).where(F.col("n_together") >= least)
    lift = (F.col("n_together") * F.lit(vertices.count())).cast("double") / (F.col("a.n") * F.col("b.n"))
    return together.select(F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"), "n_together", lift.alias("lift"))
