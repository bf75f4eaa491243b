"""The corpus pipeline on repeated rows, shared ids, clashing column names and no rows at all."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import frame, words


@pytest.fixture
def tables(scratch):
    def write(docs) -> str:
        docs.write.parquet(os.path.join(scratch, "documents.parquet"))
        return scratch

    return write


def test_repeated_and_shared_ids(spark, tables):
    import random

    rng = random.Random(8)
    prose = [" ".join(f"{words(rng, 9).lower()}." for _ in range(20)) for _ in range(30)]
    rows = [(i, t, "en", "s1") for i, t in enumerate(prose)]
    rows += [rows[3], rows[3], (5, prose[4], "en", "s2"), (6, None, None, None)]
    docs = frame(spark, rows).withColumnRenamed("kept", "repeats")
    once = corpus_pipeline.one_row_per_id(docs)
    assert once.columns == docs.columns and once.count() == 30
    assert dict(once.select("doc_id", "text").collect())[5] == max(prose[4], prose[5])
    mixed = corpus_pipeline.mixed(spark, once, "")
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
    packed = corpus_pipeline.run(spark, tables(docs))
    assert packed.count() > 0


def test_empty_table(spark, tables, no_docs):
    assert corpus_pipeline.run(spark, tables(no_docs)).count() == 0
