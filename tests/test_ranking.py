"""PageRank keeps its links in place, and the jobs keep what they reject."""

from __future__ import annotations

import glob
import os
import re

import pytest
from riverbank.plans import links as plans
from riverbank.sources.edges import parse_text_edges, read_edge_lines
from riverbank.sources.files import read_table
from tests.conftest import spark_rows


@pytest.fixture
def settings(spark):
    """Many shuffle partitions and no broadcast joins, whatever the session has."""
    wanted = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def ring(spark, n: int):
    """Every vertex links to the next two, so no source is large."""
    return spark.range(n).selectExpr(f"explode(array((id + 1) % {n}, (id + 2) % {n})) AS dst", "id AS src").select("src", "dst")


def test_rejected_lines_are_kept_beside_the_edges(spark, sf001, scratch):
    lines = read_table(spark, sf001, "edge_lines")
    edges = plans.link_edges_text(spark, sf001)
    folder = os.path.dirname(edges.inputFiles()[0])
    stored = spark.read.parquet(folder).where("NOT accepted").select("line")
    rejected = parse_text_edges(lines).rejected
    assert sorted(spark_rows(stored)) == sorted(spark_rows(rejected)) != []
    assert edges.count() + stored.count() == lines.count()

    # Made-up lines: two are too short to be an edge.
    path = os.path.join(scratch, "edges.txt")
    with open(path, "w") as file:
        file.write("1 2\n3\n2 1\n\n")
    result = plans.run_join_rank_job(spark, read_edge_lines(spark, path), iterations=1)
    assert result.n_rejected == 2 and sorted(spark_rows(result.rejected)) == [("",), ("3",)]
