"""Near-duplicate documents by an n-gram Jaccard join.

Documents are rows and n-grams columns of a sparse 0/1 matrix; its product with its own
transpose holds every pair's overlap.  Only a few blocks of that product matter: documents
meet in a block if any of ``BANDS`` keys of ``DEPTH`` minimum hashes agree, which two sets
of similarity 0.8 miss with a chance below 1 in 10^10, and unrelated ones hardly ever reach
by a shared passage.  Within a block the overlaps are accumulated as dense products of
column slices, pairs below the bound that their sizes set are discarded, and a spanning
tree of the links goes out.  ``clusters`` deals documents into blocks, so that no task holds
a large cluster whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.clusters import BLOCK, cluster_links
from riverbank.llm.text import id_and_text, map_texts, mix, span_hashes, word_hashes
from riverbank.operators.components import connected_components
from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

WORDS = 5
PERCENT = 80
BANDS, DEPTH = 48, 4
COLUMNS = 4096  # n-grams multiplied at once
_ORDERS = (mix(np.arange(1, BANDS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_BAND = np.repeat(np.arange(BANDS, dtype=np.uint64), DEPTH) << np.uint64(32)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; case of A-Z is dropped.

    A shorter text is one run as a whole; one without words has none.
    """
    hashes = word_hashes(text.lower())
    return np.unique(span_hashes(hashes, min(words, max(1, len(hashes)))))


def band_keys(found: np.ndarray) -> list[int]:
    """One key per band, from the smallest of the n-grams' hashes in ``DEPTH`` different orders."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_ORDERS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at : at + 4096] * _ORDERS[:, None]).min(1), out=least)
    return span_hashes(least.astype(np.uint64) + _BAND, DEPTH)[::DEPTH].astype(np.int64).tolist()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first position of its component, under ``100 * both >= percent * either``."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(m), sizes), times[column] > 1
    place = np.cumsum(times > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((m, m), np.float32)
    for first in range(0, int((times > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((m, min(COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        both += block @ block.T
    both = np.rint(both).astype(np.int64)
    links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    label = np.full(m, -1)
    for start in range(m):
        if label[start] < 0:
            front = np.zeros(m, bool)
            front[start] = True
            while front.any():
                label[front] = start
                front = links[front].any(0) & (label < 0)
    return label


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT, block: int = BLOCK
) -> DataFrame:
    """Link documents whose sets of ``words``-word runs have a Jaccard similarity of ``percent``/100.

    Returns ``doc_id, n_shingles, component_id`` for every row; the component is named by
    the smallest id that links reach.  Texts that are null or have no words link to nothing.
    Rows may repeat an id only with the same text.
    """
    texts = id_and_text(docs, id_col, text_col)

    def describe(ids: list, data: list[bytes]) -> dict[str, list]:
        sets = [shingles(t, words) for t in data]
        return {
            "doc_id": ids,
            "n": [len(s) for s in sets],
            "a": [int(s.sum().astype(np.int64)) for s in sets],
            "b": [int(mix(s).sum().astype(np.int64)) for s in sets],
            "keys": [band_keys(s) if len(s) else [] for s in sets],
        }

    sets = cut_lineage(map_texts(texts, "doc_id {id}, n long, a long, b long, keys array<long>", describe))
    # Documents with equal sets are one row of the matrix, named by the smallest id.
    alike = sets.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("row"), F.min_by("keys", "doc_id").alias("keys"))
    alike = cut_lineage(alike)
    entries = alike.select("row", F.explode("keys").alias("key"))
    meeting = entries.groupBy("key").agg(F.min("row").alias("least"), F.count(F.lit(1)).alias("times")).where("times > 1")
    edges = entries.join(meeting.repartition("times", "key"), "key").where("row != least").select(
        F.col("row").alias("src"), F.col("least").alias("dst")
    )
    edges = cut_lineage(edges.distinct())
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    clusters = cut_lineage(
        connected_components(ends, edges).join(alike.select(F.col("row").alias("id"), F.col("n").alias("size")), "id")
        .select(F.col("id").alias("doc_id"), "component", "size")
    )
    links = cluster_links(texts, clusters, lambda data: linked([shingles(t, words) for t in data], percent), block)
    groups = connected_components(alike.select(F.col("row").alias("id")), links)
    named = alike.select("n", "a", "b", "row").join(groups, F.col("row") == F.col("id")).select("row", "n", "a", "b", "component")
    return sets.select("doc_id", "n", "a", "b").join(named.repartition("row"), ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by links of five-word Jaccard similarity 0.8 and more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
