"""Small graphs whose results are worked out by hand."""

from __future__ import annotations

import pytest

from riverbank.operators import interactions
from riverbank.operators import wordclasses as wc
from riverbank.operators import wordgraph as wg
from riverbank.operators.runs import runs
from riverbank.operators.triangles import clustering, triangles
from tests.conftest import spark_rows
from tests.test_golden import vertices

# A comment, a blank, a repeated edge, a weight, a padded self-loop and two broken lines.
LINES = ["# c", "", "1 2", "1 2", "1 3 0.5", "03 3", "2 10", "x 1", "7"]


def test_word_graph_with_isolated_intervals(spark):
    v = vertices(spark, ["a,b", "b", "c", ""])
    edges = wg.shared_word_edges(v)
    assert sorted(spark_rows(wg.neighbor_lists(edges))) == [(0, [1], 1), (1, [0], 1)]
    assert sorted(spark_rows(wg.triplets(v, edges))) == [(0, 1, ["a", "b"], ["b"]), (1, 0, ["b"], ["a", "b"])]
    profile = wg.word_graph_profile(v, wg.word_graph_components(v), wc.edge_count(v)).first().asDict()
    assert profile == {
        "n_vertices": 4, "n_edges": 2, "n_components": 3, "n_isolated": 2,
        "largest_component": 2, "top_word": "b", "top_word_count": 2,
    }


def test_equal_word_lists_cost_one_class(spark):
    same = spark.range(100_000).selectExpr("id", "array('a', 'b', 'a') as words", "3 as n_words")
    others = spark.range(100_000, 100_002).selectExpr("id", "array('b', cast(id as string)) as words", "2 as n_words")
    empty = spark.range(100_002, 100_009).selectExpr("id", "cast(array() as array<string>) as words", "0 as n_words")
    v = same.union(others).union(empty)
    assert wc.word_classes(v).count() == 4
    assert wc.larger_source_edges(v).first()[0] == 200_000
    assert tuple(wc.most_popular_interval(v).first()) == (0, 100_001, 3)
    found = {r.id: tuple(r)[1:] for r in wc.interval_neighbours(v).where("id = 5 or id >= 100000").collect()}
    assert found == {5: (3, 100_001, 3 * 99_999 + 4), 100_000: (2, 100_001, 300_002), 100_001: (2, 100_001, 300_002)}


def test_runs_cross_slices(spark):
    places = [0, 1, 9, 10, 11, 19, 20, 21, 30, 45, 47, 50, 50, 80]
    points = spark.createDataFrame([("k", p) for p in places] + [("l", -3), ("l", 2)], "key string, at long")
    for width in (5, 10, 1000):
        one = sorted((r.key, r["first"], r["last"], r.n) for r in runs(points, ["key"], "at", 1, width).collect())
        assert one == [("k", 0, 1, 2), ("k", 9, 11, 3), ("k", 19, 21, 3), ("k", 30, 30, 1), ("k", 45, 45, 1), ("k", 47, 47, 1),
                       ("k", 50, 50, 2), ("k", 80, 80, 1), ("l", -3, -3, 1), ("l", 2, 2, 1)]
        wide = sorted((r.key, r["first"], r["last"], r.n) for r in runs(points, ["key"], "at", 9, width).collect())
        assert wide == [("k", 0, 30, 9), ("k", 45, 50, 4), ("k", 80, 80, 1), ("l", -3, 2, 2)]


def test_a_pause_of_exactly_half_an_hour(spark):
    times = ["23:50:00", "23:50:00", "00:20:00", "00:50:01"]
    rows = [(1, f"2023-05-0{1 if t[0] == '2' else 2} {t}") for t in times] + [(None, "2023-05-01 00:00:00"), (2, None)]
    actions = spark.createDataFrame(rows, "userA int, ts string").selectExpr("userA", "cast(ts as timestamp) as ts")
    found = interactions.user_sessions(actions).selectExpr("date_format(session_start, 'HH:mm')", "date_format(session_end, 'HH:mm')", "n_actions")
    assert sorted(spark_rows(found)) == [("00:50", "00:50", 1), ("23:50", "00:20", 3)]


def test_a_hub_starts_few_edges(spark):
    # Vertex 0 is linked to all others, which form a ring.
    n = 3000
    ring = spark.range(1, n + 1).selectExpr("id as src", f"id % {n} + 1 as dst")
    edges = ring.union(spark.range(1, n + 1).selectExpr("0", "id")).union(ring.selectExpr("dst", "src"))
    found = {r.id: tuple(r)[1:] for r in clustering(edges).where("id < 2").collect()}
    assert found == {0: (n, n, pytest.approx(2 / (n - 1))), 1: (3, 2, pytest.approx(2 / 3))}
    pairs = ring.selectExpr("least(src, dst) as a", "greatest(src, dst) as b").union(spark.range(1, n + 1).selectExpr("0", "id"))
    degrees = pairs.selectExpr("explode(array(a, b)) as id").groupBy("id").count().withColumnRenamed("count", "n_neighbors")
    assert triangles(pairs, degrees).where("low = 0 or mid = 0").isEmpty()
