"""Finds the links inside clusters of documents that may be alike.

A cluster is too large to hold in one task when a page was copied a million times with small
changes, and too expensive to compare pair by pair.  It is therefore dealt into blocks, and a
few of its documents, its leaders, join every block.  Copies of one page hang together by
way of the leaders, so only documents that did not join the largest group so far are still
compared with the rest.  The texts that travel grow in proportion to the cluster, times the
number of blocks that such unattached documents fill.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.text import with_ids
from riverbank.session import cut_lineage

BLOCK = 1024  # documents of one cluster compared together
USUAL_SIZE = 512  # n-grams of a usual document; longer ones count as several
LEADERS = 8  # documents of a cluster that join each of its blocks, about


def _share(parts: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), parts)


def first_tiles(clusters: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal clusters (``doc_id, component, size``) into blocks: ``doc_id, component, blocks, leads, tile, bucket``.

    Rows of one ``component`` and ``tile`` are to be compared; a ``bucket`` is what one group
    of the shuffle holds: a block of a large cluster, or some small clusters.
    """
    weight = F.greatest(F.count(F.lit(1)), F.ceil(F.sum("size") / USUAL_SIZE))
    sizes = clusters.groupBy("component").agg(
        F.ceil(weight / block).alias("blocks"), F.count(F.lit(1)).alias("members"), weight.alias("weight")
    )
    total = sizes.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    dealt = clusters.join(sizes.drop("weight").repartition("blocks", "component"), "component")
    leads = (F.col("doc_id") == F.col("component")) | (_share(F.col("members"), 1) < LEADERS)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, total // max(1, block // 2))))
    tiles = dealt.select(
        "doc_id", "component", "blocks", leads.alias("leads"),
        F.explode(F.when(leads, every).otherwise(F.array(_share(F.col("blocks"), 0)))).alias("tile"),
    )
    return tiles.withColumn("bucket", F.when(F.col("blocks") > 1, F.xxhash64("component", "tile")).otherwise(shared))


def later_tiles(compared: DataFrame, block: int = BLOCK) -> DataFrame:
    """What is left to compare in large clusters: ``doc_id, component, tile, bucket``.

    ``compared`` holds ``doc_id, component, blocks, root`` of clusters of several blocks, where
    ``root`` names the group that a document joined in its block.  Documents outside the
    largest group meet every block.
    """
    once = compared.groupBy("component", "doc_id").agg(F.max("blocks").alias("blocks"), F.min("root").alias("root"))
    groups = once.groupBy("component", "root").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("component").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"),
        F.ceil((F.sum("n") - F.max("n")) / block).alias("open_blocks"),
    )
    rows = once.join(main.where("open_blocks > 0").repartition("open_blocks", "component"), "component")
    span = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    own, open_own = _share(F.col("blocks"), 0), _share(F.col("open_blocks"), 2)
    as_any = F.transform(span(F.col("open_blocks")), lambda o: o * F.col("blocks") + own)
    as_open = F.transform(span(F.col("blocks")), lambda b: open_own * F.col("blocks") + b)
    tiles = F.when(F.col("root") != F.col("main"), F.array_union(as_any, as_open)).otherwise(as_any)
    return rows.select("doc_id", "component", F.explode(tiles).alias("tile")).withColumn("bucket", F.xxhash64("component", "tile"))


def cluster_links(
    texts: DataFrame, clusters: DataFrame, label: Callable[[list[bytes]], np.ndarray], block: int = BLOCK
) -> DataFrame:
    """Links ``src, dst`` that join the documents of each cluster which are alike, however indirectly.

    ``texts`` holds ``doc_id, text``, ``clusters`` holds ``doc_id, component, size`` for the
    documents to compare.  ``label(texts)`` gives for each text the first position of its
    group.  All pairs within a cluster are decided, except those that are linked already.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in frame.drop_duplicates(["component", "tile", "doc_id"]).groupby(["component", "tile"]):
            part = part.sort_values(["leads", "doc_id"], ascending=[False, True])
            root = label([t.encode("utf-8", "replace") for t in part.text])
            out.append(part[["doc_id", "component", "blocks"]].assign(root=part.doc_id.to_numpy()[root]))
        return pd.concat(out)

    def run(tiles: DataFrame) -> DataFrame:
        schema = f"doc_id {id_type}, component {id_type}, blocks long, root {id_type}"
        rows = with_ids(texts, tiles).select("doc_id", "text", "component", "blocks", "leads", "tile", "bucket")
        return cut_lineage(rows.groupBy("bucket").applyInPandas(compare, schema))

    compared = run(first_tiles(clusters, block))
    links = compared.where("doc_id != root").select(F.col("doc_id").alias("src"), F.col("root").alias("dst"))
    left = later_tiles(compared.where("blocks > 1"), block)
    if not left.isEmpty():
        more = run(left.withColumn("blocks", F.lit(2).cast("long")).withColumn("leads", F.lit(False)))
        links = links.union(more.where("doc_id != root").select("doc_id", "root"))
    return links
