"""Reachability along directed edges: strongly connected groups and the bow-tie around the largest one.

Groups are found by colouring.  Vertices without an edge in or without an edge out are
groups of their own and are peeled off first.  Every other vertex then takes the colour of
the highest-ranked vertex that reaches it; those that reach this vertex back within their
colour are its group.  Vertices rank by their number of edges, so the large core of a
follower graph is settled in the first pass.  The rest goes through the next pass.

A value moves on by one edge in each round, so there are as many rounds as the longest
shortest path has edges, and only vertices that changed in the last round send anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.components import connected_components
from riverbank.session import cut_lineage, drop_checkpoint, spread


def carry_highest(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Let the highest value that reaches each vertex win: ``id, value``.

    ``values`` has one row for each vertex of ``edges`` (``src, dst``); a null is below all values.
    """
    current = cut_lineage(values.select("id", "value", F.col("value").isNotNull().alias("changed")))
    while not (moving := current.where("changed")).isEmpty():
        offers = spread(moving.select(F.col("id").alias("src"), "value")).join(edges, "src")
        highest = offers.groupBy(F.col("dst").alias("id")).agg(F.max("value").alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("value").isNull() | (F.col("offer") > F.col("value")))
        after = current.join(highest, "id", "left").select(
            "id", F.when(better, F.col("offer")).otherwise(F.col("value")).alias("value"), better.alias("changed")
        )
        before, current = current, cut_lineage(after)
        drop_checkpoint(before)
    return current.select("id", "value")


def peeled(edges: DataFrame) -> DataFrame:
    """``edges`` less those that lie on no closed walk because nothing leads in, or nothing leads on.

    Ends once a round takes off less than a tenth: colouring settles the rest as well.
    """
    current = cut_lineage(edges)
    were, left = 0, current.count()
    while left and (not were or 10 * (were - left) >= were):
        sources = spread(current.select(F.col("src").alias("dst")).distinct())
        targets = spread(current.select(F.col("dst").alias("src")).distinct())
        before, current = current, cut_lineage(current.join(sources, "dst", "left_semi").join(targets, "src", "left_semi").select("src", "dst"))
        drop_checkpoint(before)
        were, left = left, current.count()
    return current


def strong_groups(edges: DataFrame) -> DataFrame:
    """The group of every vertex of ``edges``: ``id, group_id``, named by the group's smallest id.

    Two vertices are in one group if each reaches the other.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    grouped = ids.sparkSession.createDataFrame([], "id long, group_id long")
    left = peeled(edges.where("src != dst").select("src", "dst").distinct())
    while not left.isEmpty():
        ends = left.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        # One number for each place in this order: Spark finds the highest of them without sorting.
        ranks = cut_lineage(ends.orderBy("n", "id").select("id", F.monotonically_increasing_id().alias("value")))
        colours = carry_highest(ranks, left).select("id", F.col("value").alias("root"))
        end = lambda name: spread(colours).select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
        inside = cut_lineage(left.join(end("src"), "src").join(end("dst"), "dst").where("src_root = dst_root").select("src", "dst"))
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        start = colours.join(ranks, "id").select("id", F.when(F.col("value") == F.col("root"), F.lit(True)).alias("value"))
        found = carry_highest(start, back).where("value").select("id").join(colours, "id")
        names = found.groupBy("root").agg(F.min("id").alias("group_id"))
        grouped = cut_lineage(grouped.union(found.join(spread(names), "root").select("id", "group_id")))
        # What leads into a settled group within its colour is settled too, so the sources decide.
        before, left = left, peeled(inside.join(spread(grouped.select(F.col("id").alias("src"))), "src", "left_anti"))
        drop_checkpoint(before)
        drop_checkpoint(inside)
        drop_checkpoint(ranks)
    return ids.join(grouped, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """Where every vertex of ``edges`` stands to the largest strong group: ``id, group_id, region``.

    ``region`` is ``core`` for that group (the one with the smallest id among equals), ``in``
    for what reaches it, ``out`` for what it reaches, ``side`` for what is joined to it only
    when direction is ignored, and ``apart`` for the rest.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    groups = cut_lineage(strong_groups(edges))
    core = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "group_id").first()
    if core is None:
        return groups.withColumn("region", F.lit("core"))
    # Reachability is the same between whole groups, which are far fewer than vertices.
    end = lambda name: spread(groups).select(F.col("id").alias(name), F.col("group_id").alias(f"{name}_group"))
    across = edges.join(end("src"), "src").join(end("dst"), "dst").where("src_group != dst_group")
    links = cut_lineage(across.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct())
    names = groups.select(F.col("group_id").alias("id")).distinct()
    start = names.select("id", F.when(F.col("id") == core.group_id, F.lit(True)).alias("value"))
    after = carry_highest(start, links).select("id", F.col("value").alias("after"))
    before = carry_highest(start, links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).select("id", F.col("value").alias("before"))
    joined = cut_lineage(connected_components(names, links))
    home = joined.where(F.col("id") == core.group_id).first().component
    region = (
        F.when(F.col("id") == core.group_id, "core").when(F.col("before"), "in").when(F.col("after"), "out")
        .when(F.col("component") == home, "side").otherwise("apart")
    )
    regions = joined.join(before, "id").join(after, "id").select(F.col("id").alias("group_id"), region.alias("region"))
    return groups.join(spread(regions), "group_id").select("id", "group_id", "region")
