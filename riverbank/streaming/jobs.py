"""Long-running jobs over a folder that receives interaction CSV files ``<file_no>.csv``.

Each job reads the folder as a stream with the declared schema, applies the same
operator as its batch counterpart and starts a sink.  Every job returns the running
``StreamingQuery``; the caller decides whether to wait, stop or restart it.

* :func:`start_interaction_rows` appends the typed rows to Parquet;
* :func:`start_type_counts` keeps sliding (or tumbling) window counts per type and
  re-emits the whole sorted table after every micro-batch; late rows revise old windows;
* :func:`start_watermarked_type_counts` bounds that state with a watermark and appends
  each window once, when it closes;
* :func:`start_mention_feed` appends mentioned users to Parquet on a timer;
* :func:`start_watchlist_counts` keeps a running action count per listed user;
* :func:`start_approx_mentions` keeps an approximate distinct count per window;
* :func:`start_trending_mentions` keeps the most mentioned users per window;
* :func:`start_type_count_history` stores what each file adds to the type counts;
* :func:`start_mention_log` stores mentioned users in batches that can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riverbank.operators import interactions as ops
from riverbank.sources.interactions import read_interactions
from riverbank.streaming.sinks import write_parquet_stream, write_snapshot_stream, write_version_stream


def interaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder as a stream of typed interactions."""
    return read_interactions(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)


def start_interaction_rows(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every parsed line to a Parquet folder."""
    rows = interaction_stream(spark, folder, max_files_per_trigger)
    return write_parquet_stream(rows, out, checkpoint, trigger=trigger)


def start_type_counts(
    spark: SparkSession,
    folder: str,
    sink: str = "console",
    checkpoint: str | None = None,
    size: str = "60 minutes",
    slide: str | None = "30 minutes",
    sort: bool = True,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Windowed counts per type, the whole (time-ordered) table emitted every micro-batch."""
    counts = ops.type_counts(interaction_stream(spark, folder, max_files_per_trigger), size, slide)
    if sort:
        counts = ops.window_timeline(counts)
    return write_snapshot_stream(counts, sink, checkpoint, name=name, trigger=trigger)


def start_watermarked_type_counts(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    lateness: str = "6 hours",
    size: str = "60 minutes",
    slide: str | None = "30 minutes",
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Windowed counts per type with bounded state, each closed window appended once."""
    counts = ops.watermarked_type_counts(
        interaction_stream(spark, folder, max_files_per_trigger), lateness, size, slide
    )
    return write_parquet_stream(counts, out, checkpoint, trigger=trigger)


def start_mention_feed(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    every: str | None = "10 seconds",
    max_files_per_trigger: int | None = None,
    name: str | None = "mention_feed",
) -> StreamingQuery:
    """Append ``userB`` of every exact 'MT' line to a Parquet folder, one batch per ``every``."""
    mentions = ops.mentioned_users(interaction_stream(spark, folder, max_files_per_trigger))
    return write_parquet_stream(mentions, out, checkpoint, name=name, trigger=every)


def start_watchlist_counts(
    spark: SparkSession,
    folder: str,
    members: DataFrame,
    sink: str = "console",
    checkpoint: str | None = None,
    every: str | None = "5 seconds",
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running action counts per (list, listed user), the whole table emitted every ``every``.

    ``members`` is a static ``(list_id, userA)`` table; each micro-batch joins its new
    actions to it and adds them to the per-user counters kept in state.
    """
    counts = ops.watchlist_counts(interaction_stream(spark, folder, max_files_per_trigger), members)
    return write_snapshot_stream(counts, sink, checkpoint, name=name, trigger=every)


def start_approx_mentions(
    spark: SparkSession,
    folder: str,
    sink: str = "console",
    checkpoint: str | None = None,
    size: str = "60 minutes",
    slide: str | None = "30 minutes",
    lg_k: int = 14,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Approximate distinct mentioned users per window, the whole table every micro-batch."""
    counts = ops.approx_mentioned_users(interaction_stream(spark, folder, max_files_per_trigger), size, slide, lg_k)
    return write_snapshot_stream(counts, sink, checkpoint, name=name, trigger=trigger)


def start_trending_mentions(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    places: int = 10,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The most mentioned users of every window, the whole leaderboard stored after every micro-batch."""
    counts = ops.windowed_mentions(interaction_stream(spark, folder, max_files_per_trigger))
    return write_snapshot_stream(counts, out, checkpoint, trigger=trigger, finish=lambda c: ops.leaderboard(c, places))


def start_type_count_history(
    spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: str | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """What each file adds to the type counts; :func:`type_count_history` turns it into every state."""
    rows = interaction_stream(spark, folder, max_files_per_trigger).select("file_no", "ts", "type")
    return write_version_stream(rows, out, checkpoint, trigger, ops.added_type_counts)


def start_mention_log(
    spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: str | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """``userB`` of every exact 'MT' line; the stored batches can be merged while the job runs or rests."""
    mentions = ops.mentioned_users(interaction_stream(spark, folder, max_files_per_trigger))
    return write_version_stream(mentions, out, checkpoint, trigger)
