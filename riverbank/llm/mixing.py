"""Mixing sources to target weights with balanced (cube-method) sampling.

Each source gets a target number of words, so each of its documents should appear
``target / source size`` times: a whole number of times plus a fraction.  The fractions are
inclusion probabilities.  The cube method settles them while keeping two totals of the
source fixed, documents and words: it moves three undecided documents at a time along the
direction that changes neither total, until one of them reaches 0 or 1.  Blocks of
documents are settled in parallel; the two or so that each block leaves undecided meet in
the next level's blocks, until one small landing problem per source remains.
"""

from __future__ import annotations

import math
import zlib
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.llm.text import WORD
from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

BLOCK = 4096  # undecided documents settled in one group
_NEAR = 1e-9


def settle(sizes: list[float], chances: list[float], rng: np.random.Generator) -> list[float]:
    """Flight phase: new probabilities, of which at most two lie strictly between 0 and 1.

    The sum of the probabilities and the sum of ``size * probability`` stay as they were.
    """
    p = list(chances)
    waiting = [i for i in range(len(p) - 1, -1, -1) if _NEAR < p[i] < 1 - _NEAR]
    draws = iter(rng.random(len(p) + 1).tolist())
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 2:
            break
        s = [sizes[i] for i in active]
        if len(active) == 3 and len(set(s)) > 1:
            u = [s[2] - s[1], s[0] - s[2], s[1] - s[0]]
        elif s[0] == s[1]:
            u = [1, -1, *[0] * (len(active) - 2)]
        else:
            break
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in zip(active, u) if d)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in zip(active, u) if d)
        step = up if next(draws) * (up + down) < down else -down
        for i, d in zip(active, u):
            p[i] += step * d
            if p[i] < _NEAR or p[i] > 1 - _NEAR:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    return p


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Landing phase: round the few open probabilities so that the word total moves least."""
    p = list(chances)
    left = [i for i, x in enumerate(p) if 0 < x < 1]
    best = min(
        product((0.0, 1.0), repeat=len(left)),
        key=lambda r: (abs(sum(sizes[i] * (x - p[i]) for i, x in zip(left, r))), r),
    )
    for i, x in zip(left, best):
        p[i] = x
    return p


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """Per source: ``source, source_size, n_docs, target``.

    Sources in code-point order (null last) take ``weights`` in turn and split ``share`` of
    all words by weight.  No target exceeds ``most_repeats`` times its source's size; what
    that leaves over is split again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    totals = cut_lineage(totals.select("*", weight.alias("weight"), (most_repeats * F.col("source_size")).alias("cap")))

    # Of each source the target is min(cap, level * weight); raise the level until all is shared.
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("cap") < level * F.col("weight")
        capped, open_weight = totals.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (share * everything - (capped or 0)) / open_weight
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return totals.select("source", "source_size", "n_docs", target.alias("target"))


def _settle_block(level: int, columns: list[str]):
    def settle_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        seed = zlib.crc32(f"{level} {rows.doc_id.iloc[0]} {len(rows)}".encode())
        sizes = rows["size"].astype(float).tolist()
        chances = settle(sizes, rows.chance.tolist(), np.random.default_rng(seed))
        rows["chance"] = land(sizes, chances) if rows.blocks.iloc[0] == 1 else chances
        return rows[columns]

    return settle_block


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block: int = BLOCK,
) -> DataFrame:
    """How often each document appears in the mix.

    Returns ``doc_id, source, size, source_size, target, repeats`` for every row.  A
    document's size is its number of words (null text: 0).  A document appears the whole
    part of ``target / source_size`` times, and once more if sampling picks it.  Documents
    without words, and all documents of a table without words, appear 0 times.  The same
    rows always give the same mix.
    """
    sizes = cut_lineage(
        docs.select(
            docs[id_col].alias("doc_id"),
            docs[source_col].alias("source"),
            F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = source_targets(sizes, weights, share, most_repeats)
    # Dealt out again, the targets reach the join by a plain shuffle, which lets Spark split
    # the partition of a source that holds much of the table.
    targets = targets.repartition("target")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target", "n_docs", rate.alias("rate")
    )
    whole = F.floor(F.col("rate") + _NEAR)
    columns = ["doc_id", "source", "size", "source_size", "target", "n_docs", "whole", "chance"]
    state = rated.select(*columns[:-2], whole.alias("whole"), F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("chance"))

    most = targets.agg(F.max("n_docs")).first()[0] or 0
    open_docs, done, level = F.col("n_docs"), [], 0
    while True:
        last = most <= block
        undecided = (F.col("chance") > _NEAR) & (F.col("chance") < 1 - _NEAR)
        done.append(state.where(~undecided))
        blocks = F.greatest(F.ceil(open_docs / block), F.lit(1))

        grouped = state.where(undecided).withColumn("blocks", blocks).groupBy(
            "source", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("blocks")).alias("part")
        )
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
        state = cut_lineage(grouped.applyInPandas(_settle_block(level, columns), ddl))
        if last:
            break
        # Each block leaves at most two documents undecided.
        most, level = 2 * math.ceil(most / block), level + 1
        open_docs = 2 * blocks
    done.append(state)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    repeats = (F.col("whole") + F.round("chance")).cast("int")
    return out.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words with source weights 3, 1, 2 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
