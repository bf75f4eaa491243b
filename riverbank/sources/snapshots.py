"""Kernel counter snapshots taken on every host before (``b``) and after (``a``) a run.

A snapshot is one text file ``statistics/Part<run>/<kind>/<kind><host><phase>.txt``:

* ``diskstats`` files hold ``/proc/diskstats`` lines: major, minor, device name, then the
  counters, separated by runs of spaces with leading padding;
* ``dev_stats`` files hold ``/proc/net/dev``: two header lines, then ``name:`` and 16
  counters per interface (receive bytes, packets, errs, drop, fifo, frame, compressed,
  multicast, then the same eight for transmit).

All snapshots of all runs and hosts are one table ``(snapshot_path, line_no, line)``, so a
single distributed scan covers a fleet of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.text import first_token_split, space_tokens, unsigned_bigint

DISK_KIND = "diskstats"
NET_KIND = "dev_stats"


def _path_pattern(kind: str) -> str:
    return rf"Part([0-9]+)/{kind}/{kind}([0-9]+)([a-z])\.txt$"


def snapshot_keys(path: Column, kind: str) -> tuple[Column, Column, Column]:
    """``run_id, host_id, phase`` of a snapshot path of the given kind (null if it does not match)."""
    pattern = _path_pattern(kind)
    matched = path.rlike(pattern)
    run_id = F.when(matched, F.regexp_extract(path, pattern, 1).cast("bigint"))
    host_id = F.when(matched, F.regexp_extract(path, pattern, 2).cast("bigint"))
    phase = F.when(matched, F.regexp_extract(path, pattern, 3))
    return run_id, host_id, phase


def _keyed_lines(snapshots: DataFrame, kind: str, fields: list[Column]) -> DataFrame:
    """``run_id, host_id, phase, line_no`` and ``fields`` of every line of a ``kind`` snapshot.

    The keys and fields are one struct emitted through ``inline`` (a generator), so the
    path pattern and the line split run once per line: filters on the results (a device
    name, a line number) cannot be pushed below a generator and re-run them there.
    """
    run_id, host_id, phase = snapshot_keys(F.col("snapshot_path"), kind)
    parsed = F.struct(run_id.alias("run_id"), host_id.alias("host_id"), phase.alias("phase"), *fields)
    return snapshots.select(F.col("line_no"), F.inline(F.array(parsed))).where(F.col("run_id").isNotNull())


def disk_lines(snapshots: DataFrame) -> DataFrame:
    """Disk snapshot lines with keys and tokens: ``run_id, host_id, phase, line_no, device, tokens``."""
    tokens = space_tokens(F.col("line"))
    lines = _keyed_lines(snapshots, DISK_KIND, [F.get(tokens, 2).alias("device"), tokens.alias("tokens")])
    return lines.select("run_id", "host_id", "phase", "line_no", "device", "tokens")


def disk_token(index: int) -> Column:
    """A 0-based token of a disk line as a 64-bit counter."""
    return unsigned_bigint(F.get(F.col("tokens"), index))


def net_lines(snapshots: DataFrame) -> DataFrame:
    """Network snapshot lines: ``run_id, host_id, phase, line_no, interface, counters``.

    A line is cut at its first ``:``; the name is the trimmed part before it and the rest
    splits on runs of spaces into counters numbered from 1 (``counters[0]`` is counter 1).
    A name fused to its first counter (``eth0:123``) is therefore read correctly.
    """
    head, tail = first_token_split(F.col("line"), ":")
    fields = [F.trim(head).alias("interface"), space_tokens(tail).alias("counters")]
    lines = _keyed_lines(snapshots, NET_KIND, fields)
    return lines.select("run_id", "host_id", "phase", "line_no", "interface", "counters")


def net_counter(number: int) -> Column:
    """Counter ``number`` (1-based, as in the ``/proc/net/dev`` layout) as a 64-bit value."""
    return unsigned_bigint(F.get(F.col("counters"), number - 1))


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every snapshot file under ``root`` into ``(snapshot_path, line_no, line)``.

    Each file is read whole (``wholetext``) so line numbers are exact, then exploded into
    lines; snapshot files are a few kilobytes, so one file per row is cheap.
    """
    files = spark.read.text(f"{root.rstrip('/')}/*/*/*.txt", wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text")
    )
    relative = F.regexp_extract(F.col("file_path"), r"(statistics/Part[0-9]+/[^/]+/[^/]+)$", 1)
    path = F.when(relative != "", relative).otherwise(F.col("file_path"))
    lines = F.split(F.regexp_replace(F.col("text"), "\n$", ""), "\n", -1)
    return files.select(path.alias("snapshot_path"), F.posexplode(lines).alias("pos", "line")).select(
        "snapshot_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
