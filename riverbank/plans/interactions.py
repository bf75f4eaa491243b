"""Interaction-stream queries over a folder of tables, run as batch jobs.

``interaction_lines(file_no, line)`` holds the raw CSV lines of the feed and
``watch_lists(list_id, user_ids)`` the lists of users to follow.  The streaming
counterparts of these queries live in :mod:`riverbank.streaming.jobs`; they use the same
operators, so their final results equal these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbank.operators import interactions as ops
from riverbank.operators.archive import archive_lines, checked_lines, read_archive
from riverbank.session import scratch_path
from riverbank.sources.files import read_table
from riverbank.sources.interactions import (
    feed_file_profile,
    parse_interaction_lines,
    parse_watch_lists,
    rejected_interaction_lines,
)


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed interactions ``file_no, userA, userB, ts, type``, one row per line."""
    return parse_interaction_lines(read_table(spark, tables_dir, "interaction_lines"))


def interaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interaction line parsed with the declared schema."""
    return interactions(spark, tables_dir)


def interaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are malformed or hold a field that does not parse: ``file_no, line``."""
    return rejected_interaction_lines(read_table(spark, tables_dir, "interaction_lines"))


def interaction_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of each feed file: lines, rejected lines, mentions and time span."""
    return feed_file_profile(read_table(spark, tables_dir, "interaction_lines"))


def type_counts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per type in 60-minute windows sliding every 30 minutes, in time order."""
    return ops.window_timeline(ops.type_counts(interactions(spark, tables_dir), "60 minutes", "30 minutes"))


def type_counts_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per type in fixed 60-minute windows."""
    return ops.type_counts(interactions(spark, tables_dir), "60 minutes", None)


def mentioned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention feed's rows: ``userB`` of every exact 'MT' line, repeats kept."""
    return ops.mentioned_users(interactions(spark, tables_dir))


def mentioned_users_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user mentioned at least once (null forms one row if present)."""
    return ops.distinct_mentioned_users(interactions(spark, tables_dir))


def user_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each user was mentioned."""
    return ops.mention_counts(interactions(spark, tables_dir))


def watchlist_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per watch list and listed user."""
    members = parse_watch_lists(read_table(spark, tables_dir, "watch_lists"))
    return ops.watchlist_counts(interactions(spark, tables_dir), members)


def approx_mentioned_users_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct mentioned users per sliding 60-minute window."""
    return ops.approx_mentioned_users(interactions(spark, tables_dir), "60 minutes", "30 minutes")


def trending_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned users in each sliding 60-minute window."""
    return ops.leaderboard(ops.windowed_mentions(interactions(spark, tables_dir)))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions; an account that never pauses has a single very long one."""
    lines = read_table(spark, tables_dir, "interaction_lines")
    return ops.user_sessions(parse_interaction_lines(lines), rows=lines.count())


def interaction_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that come too late for windows closed after six hours, to choose that lateness by."""
    lines = checked_lines(read_table(spark, tables_dir, "interaction_lines"))
    return ops.late_lines(lines.select("file_no", "line", "ts"))


def type_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that the sliding type counts went through as files arrived."""
    return ops.type_count_history(ops.added_type_counts(interactions(spark, tables_dir)))


def interaction_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed in two runs, the second over all files again, and read every action once."""
    lines = read_table(spark, tables_dir, "interaction_lines")
    folder = scratch_path(spark, "interaction-archive")
    archive_lines(spark, lines.where("file_no % 2 = 0"), folder)
    archive_lines(spark, lines, folder)
    return read_archive(spark, folder)
