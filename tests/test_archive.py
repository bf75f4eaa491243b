"""The interaction archive: repeated runs, a run that fails halfway, and lines set aside."""

from __future__ import annotations

import os

import pytest

from riverbank.operators import archive
from tests.conftest import assert_same_rows, spark_rows

LINES = [
    (1, "7,8,2023-05-01 10:00:00,MT"), (1, "+7,8,2023-05-01 10:00:00,MT"), (1, "7,8,2023-05-01 10:00:00,mt"),
    (2, "7,8,2023-05-01 10:00:00,MT"), (2, "7,8,2023-05-02 00:00:00,RT"), (2, "7,8,2023-05-02 00:00:00"), (2, "x"),
    (3, "1,2,2023-05-02 00:00:00,"), (3, "7,8,2023-05-02 00:00:00,RT"),
]


def stored(spark, folder):
    rows = archive.read_archive(spark, folder).selectExpr("date_format(event_date, 'dd')", "userA", "type", "deliveries", "first_file_no")
    return sorted(spark_rows(rows))


def test_running_again_archives_nothing_twice(spark, scratch):
    lines = spark.createDataFrame(LINES, "file_no long, line string")
    assert archive.archive_lines(spark, lines.where("file_no < 3"), scratch) == 2
    assert archive.archive_lines(spark, lines, scratch) == 1
    assert archive.archive_lines(spark, lines, scratch) == 0
    assert stored(spark, scratch) == [("01", 7, "MT", 3, 1), ("01", 7, "mt", 1, 1), ("02", 7, "RT", 2, 2)]
    bad = [LINES[5], LINES[6], LINES[7]]
    assert_same_rows(spark_rows(archive.read_rejected(spark, scratch)), bad)


def test_a_run_that_fails_halfway_is_done_again(spark, scratch, monkeypatch):
    lines = spark.createDataFrame(LINES, "file_no long, line string")
    archive.archive_lines(spark, lines.where("file_no = 1"), scratch)
    before, write = stored(spark, scratch), archive.write_version

    def fails_at_the_list(df, folder, *args, **more):
        if os.path.basename(folder) == "files":
            raise OSError("lost")
        return write(df, folder, *args, **more)

    monkeypatch.setattr(archive, "write_version", fails_at_the_list)
    with pytest.raises(OSError):
        archive.archive_lines(spark, lines, scratch)
    assert stored(spark, scratch) == before
    monkeypatch.undo()
    assert archive.archive_lines(spark, lines, scratch) == 2
    assert [r[3] for r in stored(spark, scratch)] == [3, 1, 2]
