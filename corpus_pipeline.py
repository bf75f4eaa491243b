"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept: texts of good quality, one of each set of exact copies, one of each group of near
copies, sources mixed to their weights, and at last packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.exact_copies import exact_duplicates
from riverbank.llm.mixing import mix_sources
from riverbank.llm.near_copies import near_duplicates
from riverbank.llm.packing import VOCABULARY, pack_documents
from riverbank.llm.quality import keep_good
from riverbank.llm.text import without_ids
from riverbank.session import scratch_path
from riverbank.sources.files import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs)


def one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each set of exact copies."""
    return without_ids(docs, exact_duplicates(docs).where(~F.col("kept")))


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return without_ids(docs, near_duplicates(docs).where("doc_id != component_id"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    mix = mix_sources(docs).where("repeats > 0").select(F.col("doc_id").alias("_mixed_id"), F.col("repeats").alias("_repeats"))
    times = F.explode(F.sequence(F.lit(1), F.col("_repeats"))).alias("_time")
    return docs.join(mix, docs["doc_id"] == mix["_mixed_id"]).select(*docs.columns, times).drop("_time")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_equal),
    ("n-gram Jaccard join", one_of_similar),
    ("source mixing", mixed),
    ("best-fit packing", packed),
]


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with every id once: of rows that share an id, the one with the greatest text.

    The stages choose documents by id.  Ids are counted first, so that a table without
    repeats, the usual one, is not shuffled.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return docs
    best = docs.select("doc_id", F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text"))
    return best.groupBy("doc_id").agg(F.max_by("_row", F.struct("_text", "_row")).alias("_row")).select("_row.*")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back.

    Rows that repeat an id count as one document.  Further columns pass through all stages
    but the last, whatever their names; an empty table gives an empty result.
    """
    docs = one_row_per_id(read_table(spark, tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
