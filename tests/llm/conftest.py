"""Small made-up documents with odd rows, shared by the operators' tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, n string, component string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ro", "ti", "lé", "mu", "Xa", "9"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus() -> list[tuple[int, str | None, str | None, str | None]]:
    """Invented texts: random prose, exact and near copies, shared passages and odd rows."""
    rng = random.Random(5)
    passage, original = words(rng, 60), words(rng, 200)
    rows: list[str | None] = [words(rng, rng.randint(1, 300)) for _ in range(40)]
    rows += [f"{words(rng, 20)} {passage} {words(rng, 30)}" for _ in range(6)]
    for changes in (0, 0, 1, 2, 3, 4, 6, 8):
        copy = original.split()
        for _ in range(changes):
            copy[rng.randrange(200)] = words(rng, 1)
        rows.append(" ".join(copy))
    rows += [original.upper(), None, None, "", " \t\n", "a", "A", "one two three", "x" * 70_000, "mu " * 900, "1 2 3\x0b4"]
    return [(3 * i + 1, t, (None, "en", "fr")[i % 3], (None, "s1", "s2", "s1")[i % 4]) for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus()


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, None, "k", "s", "n", "c") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
