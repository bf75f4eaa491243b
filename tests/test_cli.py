"""The command-line jobs run end to end on small files."""

from __future__ import annotations

import os

import pytest

from riverbank.__main__ import main
from tests.test_golden import EDGES, WORD_LINES, snapshot_tables


def write_lines(path: str, lines: list[str]) -> str:
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_pagerank_jobs_write_reports(spark, scratch, capsys):
    edges = write_lines(os.path.join(scratch, "graph.txt"), ["# made-up comment line", *EDGES, "lonely"])
    main(["pagerank", edges, "--iterations", "3", "--out", os.path.join(scratch, "join")])
    assert "1 rejected lines" in capsys.readouterr().out  # text keys: the "#" line is an edge
    lines = {r.value for r in spark.read.text(os.path.join(scratch, "join")).collect()}
    assert "8 has rank: 1.0." in lines and len(lines) == 4
    main(["pregel-rank", edges, "--supersteps", "1", "--out", os.path.join(scratch, "pregel")])
    assert "1 rejected lines" in capsys.readouterr().out
    ranks = dict(r.value.split("\t") for r in spark.read.text(os.path.join(scratch, "pregel")).collect())
    assert float(ranks["2"]) == pytest.approx(0.29875, rel=1e-12) and len(ranks) == 8


def test_word_graph_job(spark, scratch, capsys):
    words = write_lines(os.path.join(scratch, "vertices.txt"), WORD_LINES)
    main(["word-graph", words, "--out", os.path.join(scratch, "avg")])
    out = capsys.readouterr().out
    assert "edges with a larger source: 4" in out
    assert "most popular word: ('a', 3)" in out
    assert "largest component: 4" in out
    assert spark.read.parquet(os.path.join(scratch, "avg")).count() == 6


def test_statistics_and_read_parquet_jobs(spark, scratch, capsys):
    disk, net = snapshot_tables(spark)
    for r in disk.unionByName(net).collect():
        path = os.path.join(scratch, r.snapshot_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a") as f:
            f.write(r.line + "\n")
    out = os.path.join(scratch, "report")
    main(["statistics", os.path.join(scratch, "statistics"), "--out", out])
    row = spark.read.parquet(out).first()
    assert (row.avg_sectors_read, row.avg_sectors_written, row.avg_rx_bytes) == (40, 80, 500)
    capsys.readouterr()
    main(["read-parquet", out, "--view", "report", "--sql", "SELECT run_id, disk_hosts FROM report"])
    assert "disk_hosts" in capsys.readouterr().out
