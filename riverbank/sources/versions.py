"""A folder of numbered versions, each written once and never changed.

A version is a Parquet folder of its own, and counts once Spark has marked it as complete.
A write that fails halfway leaves no mark, so readers go on with what was there before; a
write that is repeated adds a second copy, of which readers take one.  This needs no rename
and works on any store.  A version may cover several numbers, which is how small ones are
merged into a large one while others still arrive.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, order=True)
class Version:
    """A complete version, covering the numbers from ``first`` to ``last``."""

    first: int
    last: int
    path: str


def _files(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def write_version(df: DataFrame, folder: str, first: int, last: int | None = None, partition_by: tuple[str, ...] = ()) -> Version:
    """Write ``df`` as the version of the numbers ``first`` to ``last`` (``first`` alone if not given)."""
    last = first if last is None else last
    path = f"{folder.rstrip('/')}/v{first:012d}-{last:012d}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(path)
    return Version(first, last, path)


def versions(spark: SparkSession, folder: str) -> list[Version]:
    """The complete versions that together cover every number once, in order.

    Where a merged version covers others, it stands for them.
    """
    pattern, files = _files(spark, f"{folder.rstrip('/')}/v*-*-*/_SUCCESS")
    found = []
    for status in files.globStatus(pattern) or []:
        path = status.getPath().getParent()
        first, last, _ = path.getName()[1:].split("-")
        found.append(Version(int(first), int(last), path.toString()))
    chosen: list[Version] = []
    for version in sorted(found, key=lambda v: (v.first, -v.last, v.path)):
        if not chosen or version.first > chosen[-1].last:
            chosen.append(version)
    return chosen


def read_versions(spark: SparkSession, chosen: list[Version]) -> DataFrame:
    """The rows of several versions together."""
    if not chosen:
        raise FileNotFoundError("no complete version yet")
    parts = [spark.read.parquet(v.path) for v in chosen]
    while len(parts) > 1:  # a balanced union keeps the plan flat
        parts = [a.unionByName(b[0]) if b else a for a, *b in (parts[i : i + 2] for i in range(0, len(parts), 2))]
    return parts[0]


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the last complete version."""
    return read_versions(spark, versions(spark, folder)[-1:])


def merge_versions(spark: SparkSession, folder: str, files: int = 1) -> Version:
    """Write all present versions as a single one of ``files`` files; later ones may arrive meanwhile.

    The merged versions stay, as someone may still read them.  A merge that was interrupted
    has no effect and can be run again.
    """
    present = versions(spark, folder)
    rows = read_versions(spark, present)
    return present[0] if len(present) == 1 else write_version(rows.coalesce(files), folder, present[0].first, present[-1].last)


def drop_version(spark: SparkSession, version: Version) -> None:
    """Delete a version that this application has written."""
    path, files = _files(spark, version.path)
    files.delete(path, True)
