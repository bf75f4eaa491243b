"""Properties over the sample tables, and checks on the physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from riverbank.operators import wordgraph as wg
from riverbank.plans import interactions, links, telemetry, wordgraph
from riverbank.sources.edges import parse_numeric_edges
from riverbank.sources.files import read_table
from riverbank.sources.words import with_line_numbers
from tests.conftest import assert_same_rows, spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_word_edges_equal_brute_force(spark, sf0001):
    v = wordgraph.vertices(spark, sf0001)
    a = v.select(F.col("id").alias("src"), F.col("words").alias("w1"))
    b = v.select(F.col("id").alias("dst"), F.col("words").alias("w2"))
    brute = a.crossJoin(b).where((F.col("src") != F.col("dst")) & F.arrays_overlap("w1", "w2")).select("src", "dst")
    edges = wg.shared_word_edges(v)
    assert_same_rows(spark_rows(edges), spark_rows(brute))
    # Two holders per bucket splits every shared word over many join keys.
    assert_same_rows(spark_rows(wg.shared_word_edges(v, bucket=2)), spark_rows(brute))
    assert edges.subtract(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).count() == 0


def test_shared_word_edges_plan_has_no_cartesian_product(spark, sf0001):
    text = plan_text(wordgraph.word_graph_edges(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_component_sizes_cover_every_interval(spark, sf001):
    sizes = wordgraph.word_graph_component_sizes(spark, sf001)
    assert sizes.agg(F.sum("size")).first()[0] == read_table(spark, sf001, "interval_words").count()


def test_components_are_closed_under_edges(spark, sf001):
    comps = wordgraph.word_graph_components(spark, sf001)
    edges = wordgraph.word_graph_edges(spark, sf001)
    a = comps.select(F.col("id").alias("src"), F.col("component").alias("c1"))
    b = comps.select(F.col("id").alias("dst"), F.col("component").alias("c2"))
    assert edges.join(a, "src").join(b, "dst").where(F.col("c1") != F.col("c2")).count() == 0
    assert comps.where(F.col("component") > F.col("id")).count() == 0


def test_long_path_converges(spark):
    from riverbank.operators.components import connected_components

    n = 2000
    vertices = spark.range(n).select(F.col("id"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    comps = connected_components(vertices, edges)
    assert comps.agg(F.max("component")).first()[0] == 0


def test_sliding_counts_sum_to_twice_the_timed_rows(spark, sf001):
    counts = interactions.type_counts_sliding(spark, sf001).agg(F.sum("count")).first()[0]
    timed = interactions.interactions(spark, sf001).where(F.col("ts").isNotNull()).count()
    assert counts == 2 * timed


def test_line_numbers_ignore_split_size(spark, scratch):
    path = os.path.join(scratch, "words.txt")
    lines = [f"w{i % 97},x{i}" if i % 13 else "" for i in range(20000)]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("4096", "134217728"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = {r.line_no: r.line for r in with_line_numbers(spark, path).collect()}
            assert got == dict(enumerate(lines))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_no_python_evaluation_in_plans(spark, sf0001):
    plans = [
        interactions.type_counts_sliding(spark, sf0001),
        interactions.watchlist_activity(spark, sf0001),
        links.link_graph_profile(spark, sf0001),
        telemetry.io_report(spark, sf0001),
        wordgraph.word_graph_neighbor_counts(spark, sf0001),
    ]
    for df in plans:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(parse_numeric_edges(read_table(spark, sf0001, "edge_lines").withColumn("other", F.rand())).edges)
    assert "ReadSchema: struct<line:string>" in text
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan_text(wordgraph.word_graph_vertices(spark, sf0001))


def test_rank_reports_round_trip(spark, sf0001):
    report = links.link_rank_pregel_report(spark, sf0001)
    parsed = report.select(
        F.split("line", "\t").getItem(0).cast("bigint").alias("id"),
        F.split("line", "\t").getItem(1).cast("double").alias("rank"),
    )
    assert_same_rows(spark_rows(parsed), spark_rows(links.link_rank_pregel(spark, sf0001)), rel=1e-12)
    sentences = links.link_rank_report(spark, sf0001)
    pattern = r"^(.*) has rank: (.*)\.$"
    parsed = sentences.select(
        F.regexp_extract("line", pattern, 1).alias("id"),
        F.regexp_extract("line", pattern, 2).cast("double").alias("rank"),
    )
    assert_same_rows(spark_rows(parsed), spark_rows(links.link_rank_join(spark, sf0001)), rel=1e-12)


def test_word_file_reads_like_the_numbered_table(spark, sf001, scratch):
    table = read_table(spark, sf001, "interval_words")
    rows = sorted((r.line_no, r.line) for r in table.collect())
    assert [n for n, _ in rows] == list(range(len(rows)))
    assert not any("\n" in line or "\r" in line for _, line in rows)
    path = os.path.join(scratch, "words.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for _, line in rows))
    from riverbank.sources.words import read_vertex_words

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        from_file = read_vertex_words(spark, path)
        assert_same_rows(spark_rows(from_file), spark_rows(wordgraph.vertices(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_components_without_edges(spark):
    from riverbank.operators.components import connected_components

    vertices = spark.range(5).select(F.col("id"))
    edges = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    got = sorted((r.id, r.component) for r in connected_components(vertices, edges).collect())
    assert got == [(i, i) for i in range(5)]
