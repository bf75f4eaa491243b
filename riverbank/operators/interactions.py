"""Operators over typed interactions ``(file_no, userA, userB, ts, type)``.

Each operator is a plain DataFrame transformation, so the same code runs on a batch
DataFrame and on a streaming one (where Spark keeps the aggregation state between
micro-batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.operators.runs import runs

MENTION = "MT"


def type_counts(interactions: DataFrame, size: str = "60 minutes", slide: str | None = "30 minutes") -> DataFrame:
    """Interactions per action type and event-time window: ``window_start, type, count``.

    Windows are aligned to the epoch and half-open, so with a 30-minute slide every
    timestamp lies in exactly two 60-minute windows; ``slide=None`` gives tumbling windows.
    Rows with a null timestamp fall out; a null type is a group of its own.  Without a
    watermark no state is dropped, so a late row still revises its old windows.
    """
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (
        interactions.groupBy(window.alias("window"), F.col("type"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), "type", "count")
    )


def watermarked_type_counts(
    interactions: DataFrame,
    lateness: str = "6 hours",
    size: str = "60 minutes",
    slide: str | None = "30 minutes",
) -> DataFrame:
    """Windowed type counts with bounded state: ``window_start, window_end, type, count``.

    The watermark trails the largest event time seen by ``lateness``; a window is closed,
    emitted once (append mode) and its state dropped when the watermark passes its end.
    Rows later than that are dropped.  On a batch DataFrame the watermark has no effect.
    """
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (
        interactions.where(F.col("ts").isNotNull())
        .withWatermark("ts", lateness)
        .groupBy(window.alias("window"), F.col("type"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "type",
            "count",
        )
    )


def window_timeline(counts: DataFrame) -> DataFrame:
    """Windowed counts in time order, then by type."""
    return counts.orderBy(F.col("window_start"), F.col("type"))


def mentioned_users(interactions: DataFrame, kind: str = MENTION) -> DataFrame:
    """``userB`` of every action of exactly type ``kind``; repeats kept, null ids kept."""
    return interactions.where(F.col("type") == F.lit(kind)).select("userB")


def distinct_mentioned_users(interactions: DataFrame, kind: str = MENTION) -> DataFrame:
    """Each user mentioned at least once; a null ``userB`` forms one row if present."""
    return mentioned_users(interactions, kind).distinct()


def mention_counts(interactions: DataFrame, kind: str = MENTION) -> DataFrame:
    """How often each (non-null) user was mentioned: ``userB, count``.

    Map-side partial aggregation keeps a popular user from flooding one task.
    """
    return (
        mentioned_users(interactions, kind)
        .where(F.col("userB").isNotNull())
        .groupBy("userB")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_mentioned_users(
    interactions: DataFrame,
    size: str = "60 minutes",
    slide: str | None = "30 minutes",
    lg_k: int = 14,
    kind: str = MENTION,
) -> DataFrame:
    """Approximate distinct mentioned users per window: ``window_start, n_users``.

    One HyperLogLog sketch per window (Apache DataSketches, ``2**lg_k`` buckets; the
    relative standard error is about ``1.04 / sqrt(2**lg_k)``, 0.8% at the default).  A
    sketch stays small and exact-ish while a window holds few users, is bounded however
    many it holds, and merges across partial aggregates and micro-batches.
    """
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (
        interactions.where((F.col("type") == F.lit(kind)) & F.col("ts").isNotNull() & F.col("userB").isNotNull())
        .groupBy(window.alias("window"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userB", lg_k)).alias("n_users"))
        .select(F.col("window.start").alias("window_start"), F.col("n_users").cast("bigint").alias("n_users"))
    )


def watchlist_actions(interactions: DataFrame, members: DataFrame) -> DataFrame:
    """Actions whose ``userA`` is on some watch list (any type, any timestamp)."""
    listed = members.select("userA").distinct()
    return interactions.join(listed, "userA", "left_semi")


def watchlist_counts(interactions: DataFrame, members: DataFrame) -> DataFrame:
    """Actions per watch list and listed user: ``list_id, userA, count`` (count >= 1).

    In a batch the actions are first cut down to listed users and counted per user
    (partial aggregation absorbs a hot user), and only the small per-user counts meet the
    membership table.  A stream keeps one running counter per (list, user) in state.
    """
    if interactions.isStreaming:
        return (
            interactions.select("userA")
            .join(members.select("list_id", "userA"), "userA")
            .groupBy("list_id", "userA")
            .agg(F.count(F.lit(1)).alias("count"))
        )
    per_user = (
        watchlist_actions(interactions.select("userA"), members)
        .groupBy("userA")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return per_user.join(members.select("list_id", "userA"), "userA").select("list_id", "userA", "count")


def windowed_mentions(interactions: DataFrame, size: str = "60 minutes", slide: str = "30 minutes", kind: str = MENTION) -> DataFrame:
    """Mentions of each user in each event-time window: ``window_start, userB, count``."""
    timed = interactions.where((F.col("type") == F.lit(kind)) & F.col("ts").isNotNull() & F.col("userB").isNotNull())
    counts = timed.groupBy(F.window("ts", size, slide).alias("window"), "userB").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "userB", "count")


def leaderboard(counts: DataFrame, places: int = 10) -> DataFrame:
    """The most mentioned users of each window, ties to the smaller id: ``window_start, place, userB, count``.

    Spark keeps the best ``places`` of each window in every task before the shuffle, so a
    window's many users never meet in one task.
    """
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), "userB")
    ranked = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return ranked.select("window_start", "place", "userB", "count")


def user_sessions(interactions: DataFrame, pause: int = 1800, width: int = 21_600, rows: int | None = None) -> DataFrame:
    """Sessions of each user, cut where more than ``pause`` seconds pass without an action.

    Returns ``userA, session_start, session_end, n_actions``; rows without a user or a time
    are left out.  A user who never pauses is worked on in slices of ``width`` seconds.
    ``rows`` is the number of actions, if it is known.
    """
    actions = interactions.where(F.col("userA").isNotNull() & F.col("ts").isNotNull())
    found = runs(actions.select("userA", F.unix_timestamp("ts").alias("at")), ["userA"], "at", pause, width, rows)
    return found.select(
        "userA", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"),
        F.col("n").alias("n_actions"),
    )


def late_lines(lines: DataFrame, lateness: int = 21_600, slide: int = 1800) -> DataFrame:
    """Lines that come after a window they belong to was closed: ``file_no, line, event_time, behind_seconds``.

    ``lines`` holds ``file_no, line, ts``.  When a file arrives, stream time is the latest
    time in all files before it, and windows (which end every ``slide`` seconds) that end
    ``lateness`` seconds before that or earlier are closed.  One row per file is enough to
    find these thresholds.
    """
    files = lines.groupBy("file_no").agg(F.unix_timestamp(F.max("ts")).alias("latest"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    clock = files.select("file_no", F.max("latest").over(before).alias("stream_time")).where("stream_time IS NOT NULL")
    closed = F.floor((F.col("stream_time") - lateness) / slide) * slide
    at = F.unix_timestamp("ts")
    return lines.where("ts IS NOT NULL").join(clock.repartition("stream_time"), "file_no").where(at < closed).select(
        "file_no", "line", F.col("ts").alias("event_time"), (F.col("stream_time") - at).alias("behind_seconds")
    )


def added_type_counts(interactions: DataFrame, size: str = "60 minutes", slide: str = "30 minutes") -> DataFrame:
    """What each feed file adds to the windowed type counts: ``file_no, window_start, type, added``."""
    timed = interactions.where(F.col("ts").isNotNull())
    counts = timed.groupBy("file_no", F.window("ts", size, slide).alias("window"), "type").agg(F.count(F.lit(1)).alias("added"))
    return counts.select("file_no", F.col("window.start").alias("window_start"), "type", "added")


def type_count_history(added: DataFrame) -> DataFrame:
    """Every state of the windowed type counts: ``file_no, window_start, type, added, count``.

    ``count`` is a window's total once the file was read.
    """
    so_far = Window.partitionBy("window_start", "type").orderBy("file_no").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("file_no", "window_start", "type", "added", F.sum("added").over(so_far).alias("count"))
