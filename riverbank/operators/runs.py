"""Runs of points that lie close together, such as sessions of activity or unbroken stretches.

Points are cut into slices of the number line, runs are found in every slice by itself, and
only runs that end near the edge of their slice are joined with those beyond it.  A key that
holds a large share of all points is so spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.session import parts_for


def _join_runs(found: DataFrame, keys: list[str], gap: int, parts: int) -> DataFrame:
    """Join runs ``first, last, n`` of the same ``keys`` that are at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
    numbered = found.repartition(parts, *keys).withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    ).drop("_run")


def runs(points: DataFrame, keys: list[str], at: str, gap: int, width: int, rows: int | None = None) -> DataFrame:
    """Longest runs of points at most ``gap`` apart: ``keys..., first, last, n``.

    ``at`` is a whole number; points at the same place count in ``n`` each.  ``width`` is the
    length of a slice; each slice of a key is worked on by one task, which sees equal points
    only once.  There are as many partitions as ``rows``, the number of points or a little
    more, calls for; without it the points are counted.
    """
    parts = parts_for(points.sparkSession, points.count() if rows is None else rows)
    dealt = points.select(*keys, F.col(at).cast("long").alias("first")).repartition(parts, *keys, "first")
    moments = dealt.groupBy(*keys, "first").agg(F.count(F.lit(1)).alias("n"))
    sliced = moments.withColumns({"last": F.col("first"), "_slice": F.floor(F.col("first") / F.lit(width))})
    pieces = _join_runs(sliced, [*keys, "_slice"], gap, parts)
    start = F.col("_slice") * width
    near_edge = (F.col("first") - start < gap) | (start + width - F.col("last") <= gap)
    # One pass tells both kinds apart: a run away from the edges is a group of its own.
    inner = F.when(~near_edge, F.col("first"))
    return _join_runs(pieces.withColumn("_inner", inner), [*keys, "_inner"], gap, parts).drop("_inner")
