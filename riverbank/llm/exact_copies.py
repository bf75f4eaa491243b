"""Exact duplicates by content-defined chunk recipes.

A rolling hash cuts each text into chunks at places that depend only on nearby bytes.
Every distinct chunk travels once, to check that its 128-bit identifier stands for no other
chunk; a document is then just its ordered list of identifiers, and documents are equal
exactly when their lists are.  Long texts never meet each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts, mix
from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

LEAST, USUAL, MOST = 1024, 4096, 32768  # bytes of a chunk
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunks(text: bytes, least: int = LEAST, usual: int = USUAL, most: int = MOST) -> list[bytes]:
    """Cut ``text`` where the hash of the 32 bytes before a place is a multiple of ``usual``.

    Joined, the chunks give the text back; an empty text is one empty chunk.
    """
    if len(text) <= least:
        return [text]
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint32(pow(0x9E3779B1, width, 2**32))
        rolling = wider
    marks = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(usual) == 0) + 1
    cuts = [0]
    for mark in [*marks.tolist(), len(text)]:
        while mark - cuts[-1] > most:
            cuts.append(cuts[-1] + most)
        if mark - cuts[-1] >= least:
            cuts.append(mark)
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row; the digest is
    of the lower-cased text.  A null text counts as empty, and empty texts equal each other.
    Rows that repeat an id are all counted and share that id's fate.  An identifier is two
    hashes of ``id_bits`` bits; if two chunks ever share one, all are identified anew.
    """
    texts = id_and_text(docs, id_col, text_col)

    def cut(ids: list, data: list[bytes]) -> dict[str, list]:
        low = [t.lower() for t in data]  # bytes.lower() touches A-Z alone
        return {"doc_id": ids, "sha": [hashlib.sha256(t).hexdigest() for t in low], "chunks": [chunks(t) for t in low]}

    cut_texts = map_texts(texts, "doc_id {id}, sha string, chunks array<binary>", cut)

    def identifier(chunk, seed: int):
        halves = [F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + k), chunk), 64 - id_bits) for k in (0, 1)]
        return F.array(*halves)

    seed = 0
    while True:
        one = cut_texts.select(F.explode("chunks").alias("chunk"))
        distinct = one.select(identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            break
        seed += 1

    recipes = cut_lineage(
        cut_texts.select("doc_id", "sha", F.transform("chunks", lambda c: identifier(c, seed)).alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Dealt out again, the groups reach the join by a plain shuffle, which lets Spark split
    # the partition of a very large group of copies.
    groups = groups.repartition(F.col("keep_id"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many copies there are."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
