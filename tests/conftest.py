"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

os.environ.setdefault("TZ", "UTC")


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("riverbank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riverbank-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="riverbank-test-")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    """Multiset equality of rows; floats compared with a relative tolerance."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=lambda r: repr(tuple(x if not isinstance(x, float) else 0 for x in r)))
        e.sort(key=lambda r: repr(tuple(x if not isinstance(x, float) else 0 for x in r)))
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re)
        for xa, xe in zip(ra, re):
            if isinstance(xa, float) or isinstance(xe, float):
                assert xa is not None and xe is not None and math.isclose(xa, xe, rel_tol=rel, abs_tol=1e-12), (
                    f"row {i}: {ra} != {re}"
                )
            else:
                assert xa == xe, f"row {i}: {ra} != {re}"


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
