"""Streaming sinks: append-only Parquet, and whole-result snapshots per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riverbank.sources.versions import drop_version, write_version

AVAILABLE_NOW = "available-now"
ONCE = "once"
SNAPSHOTS_KEPT = 3  # versions of a running result that stay readable


def with_trigger(writer, trigger: str | None):
    """Apply a trigger: a duration such as ``'10 seconds'``, ``'available-now'``, ``'once'``
    or ``None`` for Spark's default (start the next batch as soon as the last one ends)."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger == ONCE:
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def write_parquet_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a Parquet folder, with offsets and commits checkpointed.

    The file sink commits a batch's files and its offsets together, so a query restarted
    from the same checkpoint neither loses nor repeats rows.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def write_snapshot_stream(
    df: DataFrame,
    sink: str = "console",
    checkpoint: str | None = None,
    name: str | None = None,
    trigger: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Emit the whole aggregate after every micro-batch (complete output mode).

    ``sink`` is ``'console'`` (untruncated, every row), ``'memory'`` (an in-memory table
    named ``name``, for small results and tests) or a folder, which gets a version of the
    whole result for every micro-batch, written by the executors.  Read it with
    :func:`riverbank.sources.versions.read_latest`: a batch that fails leaves the version
    before it readable.  A folder belongs to one checkpoint.  ``finish`` turns the aggregate
    into what is stored in a folder, with operations that streams don't allow.
    """
    writer = df.writeStream.outputMode("complete")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if sink == "console":
        writer = writer.format("console").option("truncate", "false").option("numRows", str(2**31 - 1))
    elif sink == "memory":
        if not name:
            raise ValueError("a memory sink needs a query name")
        writer = writer.format("memory")
    else:
        written = []

        def write_snapshot(batch: DataFrame, batch_id: int) -> None:
            written.append(write_version(finish(batch) if finish else batch, sink, batch_id))
            if len(written) > SNAPSHOTS_KEPT:
                drop_version(batch.sparkSession, written.pop(0))

        writer = writer.foreachBatch(write_snapshot)
    return with_trigger(writer, trigger).start()


def write_version_stream(
    df: DataFrame, folder: str, checkpoint: str, trigger: str | None = None, finish: Callable[[DataFrame], DataFrame] | None = None
) -> StreamingQuery:
    """Store each micro-batch's new rows as a version of ``folder``, after ``finish``.

    A batch that is repeated after a failure is read once, so no row is lost or repeated.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_version(finish(batch) if finish else batch, folder, batch_id) and None
    )
    return with_trigger(writer, trigger).start()
