"""A clean archive of the interaction feed: every valid action once, stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.text import regex_tokens
from riverbank.session import cut_lineage
from riverbank.sources.interactions import INTERACTION_CSV_OPTIONS, INTERACTION_DDL
from riverbank.sources.versions import read_versions, versions, write_version

ACTION = ["event_date", "userA", "userB", "ts", "type"]


def checked_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with their parsed fields and whether they are ``valid``: four fields that all parse."""
    parsed = F.from_csv("line", INTERACTION_DDL, INTERACTION_CSV_OPTIONS).alias("r")
    fields = F.size(regex_tokens("line", ",")).alias("fields")
    # Out of a generator, the parser runs once per line.
    rows = lines.select(F.col("file_no").cast("long").alias("file_no"), "line", F.inline(F.array(F.struct(parsed, fields))))
    valid = F.col("fields") == 4
    for name in ("userA", "userB", "timestamp", "type"):
        valid &= F.col("r")[name].isNotNull()
    return rows.select("file_no", "line", "r.userA", "r.userB", F.col("r.timestamp").alias("ts"), "r.type", valid.alias("valid"))


def distinct_actions(checked: DataFrame) -> DataFrame:
    """Each action once, with how many valid lines carry it and the first file that does."""
    valid = checked.where("valid").withColumn("event_date", F.to_date("ts"))
    return valid.groupBy(*ACTION).agg(F.count(F.lit(1)).alias("deliveries"), F.min("file_no").alias("first_file_no"))


def archive_lines(spark: SparkSession, lines: DataFrame, folder: str) -> int:
    """Add the files of ``lines`` (``file_no, line``) that are new to the archive; returns how many.

    A file must be complete when it is archived, and is never archived twice.  Actions are
    stored by ``event_date``, invalid lines beside them as ``file_no, line``.  The list of
    files is written last: if a run fails before that, its files count as new in the next.
    """
    known = versions(spark, f"{folder}/files")
    files = lines.select(F.col("file_no").cast("long").alias("file_no")).distinct()
    if known:
        files = files.join(read_versions(spark, known), "file_no", "left_anti")
    files = cut_lineage(files)
    count = files.count()
    if count:
        run = known[-1].last + 1 if known else 0
        checked = checked_lines(lines.join(files, "file_no", "left_semi"))
        by_day = distinct_actions(checked).repartition("event_date", F.pmod(F.hash("userA"), F.lit(16)))
        actions = write_version(by_day, f"{folder}/actions", run, partition_by=("event_date",))
        rejected = write_version(checked.where("NOT valid").select("file_no", "line"), f"{folder}/rejected", run)
        paths = {"actions": actions.path, "rejected": rejected.path}
        write_version(files.select("file_no", *[F.lit(p).alias(k) for k, p in paths.items()]), f"{folder}/files", run)
    return count


def _stored(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """What the complete runs have written; leftovers of failed runs are not on their lists."""
    listed = read_versions(spark, versions(spark, f"{folder}/files")).select(kind).distinct()
    parts = [spark.read.parquet(r[0]) for r in listed.collect()]  # one path for each run
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived actions once: ``event_date, userA, userB, ts, type, deliveries, first_file_no``."""
    return _stored(spark, folder, "actions").groupBy(*ACTION).agg(
        F.sum("deliveries").alias("deliveries"), F.min("first_file_no").alias("first_file_no")
    )


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that were set aside: ``file_no, line``."""
    return _stored(spark, folder, "rejected")
