"""Strong groups and the bow-tie against plain search over small graphs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from riverbank.operators.reach import bow_tie
from tests.conftest import spark_rows


def reached(start: int, edges: set[tuple[int, int]]) -> set[int]:
    found, open_ids = {start}, [start]
    while open_ids:
        at = open_ids.pop()
        new = {b for a, b in edges if a == at} - found
        found |= new
        open_ids += new
    return found


def expected(edges: set[tuple[int, int]]) -> set[tuple[int, int, str]]:
    ids = {x for e in edges for x in e}
    after = {x: reached(x, edges) for x in ids}
    group = {x: min(y for y in after[x] if x in after[y]) for x in ids}
    core = min(Counter(group.values()).items(), key=lambda g: (-g[1], g[0]))[0]
    joined = reached(core, edges | {(b, a) for a, b in edges})

    def region(x: int) -> str:
        if group[x] == core:
            return "core"
        return "in" if core in after[x] else "out" if x in after[core] else "side" if x in joined else "apart"

    return {(x, group[x], region(x)) for x in ids}


def some_graph(seed: int) -> set[tuple[int, int]]:
    pick = random.Random(seed)
    return {(pick.randrange(40), pick.randrange(40)) for _ in range(48)}


@pytest.mark.parametrize(
    "edges",
    [
        {(1, 2), (2, 3), (3, 1), (0, 1), (3, 4), (0, 5), (6, 4), (7, 8), (8, 7), (9, 9), (-1, 0)},
        {(1, 2), (2, 3), (3, 4)},  # no vertex gets back: the smallest one is the core
        {(4, 5), (5, 4), (1, 2), (2, 1), (5, 1)},
        some_graph(1),
        some_graph(2),
    ],
)
def test_bow_tie_matches_plain_search(spark, edges):
    rows = [*edges, *sorted(edges)[:2]]  # repeats don't matter
    found = spark_rows(bow_tie(spark.createDataFrame(rows, "src long, dst long")))
    assert len(found) == len(set(found)) and set(found) == expected(edges)


def test_no_edges(spark):
    assert spark_rows(bow_tie(spark.createDataFrame([], "src long, dst long"))) == []
