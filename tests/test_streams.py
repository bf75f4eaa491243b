"""Streaming jobs over real CSV folders: final results equal the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riverbank.operators import interactions as iops
from riverbank.sources.files import query_view
from riverbank.sources.interactions import members_from_ids, read_interactions
from riverbank.sources.versions import merge_versions, read_latest, read_versions, versions, write_version
from riverbank.streaming import jobs
from riverbank.streaming.sinks import AVAILABLE_NOW
from tests.conftest import assert_same_rows, spark_rows
from tests.test_golden import EXPECTED_SLIDING, FILE_1, FILE_2, window_rows

# A third file arriving later with a row for an old window, and one for a new window.
FILE_3 = ["5,6,2012-07-01 00:20:00,RT", "6,1,2012-07-01 02:10:00,MT"]


def drop_file(folder: str, no: int, lines: list[str], order: int) -> None:
    path = os.path.join(folder, f"{no}.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    stamp = 1_600_000_000 + order
    os.utime(path, (stamp, stamp))


def feed(folder: str, files: list[list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for order, lines in enumerate(files, start=1):
        drop_file(folder, order, lines, order)


def test_type_counts_stream_matches_batch_across_batches(spark, scratch):
    folder = os.path.join(scratch, "in")
    feed(folder, [FILE_1, FILE_2])
    query = jobs.start_type_counts(
        spark, folder, "memory", os.path.join(scratch, "cp"), trigger=AVAILABLE_NOW,
        max_files_per_trigger=1, name="golden_type_counts",
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1  # two micro-batches, state carried over
    assert window_rows(spark.table("golden_type_counts")) == EXPECTED_SLIDING


def test_late_file_revises_old_windows_and_restart_keeps_state(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    feed(folder, [FILE_1, FILE_2])
    jobs.start_type_counts(spark, folder, out, cp, trigger=AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    drop_file(folder, 3, FILE_3, 3)
    jobs.start_type_counts(spark, folder, out, cp, trigger=AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    batch = iops.window_timeline(iops.type_counts(read_interactions(spark, folder)))
    assert window_rows(read_latest(spark, out).orderBy("window_start", "type")) == window_rows(batch)
    counts = dict(((r[0], r[1]), r[2]) for r in window_rows(batch))
    assert counts[("2012-07-01 00:00:00", "RT")] == 2


def test_mention_feed_restart_neither_loses_nor_repeats(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    feed(folder, [FILE_1])
    jobs.start_mention_feed(spark, folder, out, cp, every=AVAILABLE_NOW, name=None).awaitTermination()
    drop_file(folder, 2, FILE_2, 2)
    jobs.start_mention_feed(spark, folder, out, cp, every=AVAILABLE_NOW, name=None).awaitTermination()
    jobs.start_mention_feed(spark, folder, out, cp, every=AVAILABLE_NOW, name=None).awaitTermination()
    rows = spark_rows(query_view(spark.read.parquet(out), "feed_back", "SELECT * FROM feed_back"))
    assert sorted(rows, key=str) == sorted([(2,), (2,), (2,), (None,)], key=str)


def test_mention_feed_on_a_timer(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    feed(folder, [FILE_1, FILE_2])
    query = jobs.start_mention_feed(spark, folder, out, cp, every="1 second", name=None)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == 4


def test_watchlist_and_approx_streams(spark, scratch):
    folder = os.path.join(scratch, "in")
    feed(folder, [FILE_1, FILE_2])
    members = members_from_ids(spark, [1, 3, 9])
    q = jobs.start_watchlist_counts(
        spark, folder, members, "memory", os.path.join(scratch, "cp1"), every=AVAILABLE_NOW,
        max_files_per_trigger=1, name="golden_watch",
    )
    q.awaitTermination()
    assert sorted((r.userA, r["count"]) for r in spark.table("golden_watch").collect()) == [(1, 3), (3, 1)]
    q = jobs.start_approx_mentions(
        spark, folder, "memory", os.path.join(scratch, "cp2"), trigger=AVAILABLE_NOW,
        max_files_per_trigger=1, name="golden_approx",
    )
    q.awaitTermination()
    got = {r[0]: r[1] for r in spark.table("golden_approx").select(F.date_format("window_start", "HH:mm"), "n_users").collect()}
    assert got == {"23:30": 1, "00:00": 1, "00:30": 1}


def test_watermark_drops_rows_later_than_the_allowed_lateness(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    # Spark drops input older than the previous micro-batch's watermark, so the late row
    # comes two batches after the watermark has passed it.
    feed(
        folder,
        [FILE_1, ["9,9,2012-07-01 12:00:00,RT"], ["7,7,2012-07-02 12:00:00,RT"], ["8,8,2012-07-01 00:40:00,RE"]],
    )
    jobs.start_watermarked_type_counts(
        spark, folder, out, cp, lateness="1 hour", trigger=AVAILABLE_NOW, max_files_per_trigger=1
    ).awaitTermination()
    rows = spark.read.parquet(out)
    assert rows.where("type = 'RE'").count() == 0  # arrived after the watermark passed its windows
    assert rows.where("type = 'MT'").count() > 0


def test_interaction_rows_stream(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    feed(folder, [FILE_1, FILE_2])
    jobs.start_interaction_rows(spark, folder, out, cp, trigger=AVAILABLE_NOW, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(spark_rows(spark.read.parquet(out).select("file_no", "userA", "userB", "ts", "type")),
                     spark_rows(read_interactions(spark, folder)))
    assert sorted({r.file_no for r in spark.read.parquet(out).collect()}) == [1, 2]


def board(df) -> dict:
    return {(str(r.window_start)[11:16], r.place): (r.userB, r["count"]) for r in df.collect()}


def test_leaderboard_after_every_batch(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    mention = lambda user, time: f"1,{user},2012-07-01 {time}:00,MT"
    feed(folder, [[mention(7, "10:05"), mention(5, "10:10")], [mention(7, "12:00")], [mention(9, "10:20")] * 2])
    jobs.start_trending_mentions(spark, folder, out, cp, 2, AVAILABLE_NOW, 1).awaitTermination()
    first, second, third = [board(read_versions(spark, [v])) for v in versions(spark, out)]
    assert first == {("09:30", 1): (5, 1), ("09:30", 2): (7, 1), ("10:00", 1): (5, 1), ("10:00", 2): (7, 1)}
    assert second == first | {("11:30", 1): (7, 1), ("12:00", 1): (7, 1)}
    assert third == second | {("09:30", 1): (9, 2), ("09:30", 2): (5, 1), ("10:00", 1): (9, 2), ("10:00", 2): (5, 1)}


def test_a_failed_batch_leaves_the_result_before_it(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    feed(folder, [FILE_1])
    run = lambda: jobs.start_type_counts(spark, folder, out, cp, trigger=AVAILABLE_NOW).awaitTermination()
    run()
    before = spark_rows(read_latest(spark, out))
    half = spark.range(10).select(F.when(F.col("id") < 9, 1).otherwise(F.raise_error(F.lit("lost"))).alias("x"))
    with pytest.raises(PySparkException):
        write_version(half.repartition(4), out, 1)
    assert spark_rows(read_latest(spark, out)) == before
    drop_file(folder, 2, FILE_2, 2)
    run()
    assert window_rows(read_latest(spark, out).orderBy("window_start", "type")) == EXPECTED_SLIDING


def test_history_survives_a_restart_and_a_repeated_batch(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    run = lambda: jobs.start_type_count_history(spark, folder, out, cp, AVAILABLE_NOW, 1).awaitTermination()
    feed(folder, [FILE_1, FILE_2])
    run()
    drop_file(folder, 3, FILE_3, 3)
    run()
    write_version(read_latest(spark, out), out, 2)  # as if the last batch had been repeated
    got = iops.type_count_history(read_versions(spark, versions(spark, out)))
    want = iops.type_count_history(iops.added_type_counts(read_interactions(spark, folder)))
    assert_same_rows(spark_rows(got), spark_rows(want))
    last = got.groupBy("window_start", "type").agg(F.max_by("count", "file_no"))
    assert_same_rows(spark_rows(last), spark_rows(iops.type_counts(read_interactions(spark, folder))))


def test_merging_the_feed_loses_and_repeats_nothing(spark, scratch):
    folder, out, cp = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    run = lambda: jobs.start_mention_log(spark, folder, out, cp, AVAILABLE_NOW, 1).awaitTermination()
    rows = lambda: sorted(spark_rows(read_versions(spark, versions(spark, out))), key=str)
    feed(folder, [FILE_1, FILE_2])
    run()
    before = rows()
    merge_versions(spark, out)
    merge_versions(spark, out)
    assert rows() == before and len(versions(spark, out)) == 1
    drop_file(folder, 3, FILE_3, 3)
    run()
    assert [(v.first, v.last) for v in versions(spark, out)] == [(0, 1), (2, 2)]
    merge_versions(spark, out)
    assert rows() == sorted([*before, (1,)], key=str) and len(versions(spark, out)) == 1
