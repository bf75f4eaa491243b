"""Small hand-derived cases for every family of operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riverbank.operators import components as cops
from riverbank.operators import interactions as iops
from riverbank.operators import telemetry as tm
from riverbank.operators import wordgraph as wg
from riverbank.sources.edges import parse_numeric_edges, parse_text_edges
from riverbank.sources.interactions import members_from_ids, parse_interaction_lines, read_interactions
from riverbank.sources.snapshots import read_snapshot_files
from riverbank.sources.words import parse_vertex_words
from tests.conftest import assert_same_rows, spark_rows

FILE_1 = ["1,2,2012-07-01 00:10:00,MT", "1,3,2012-07-01 00:30:00,RT", "2,2,2012-07-01 00:59:59,MT"]
# The second file brings a boundary time, a late row, nulls, a bad id and a lower-case type.
FILE_2 = ["3,1,2012-07-01 01:00:00,RE", "1,2,2012-07-01 00:05:00,MT", "4,,,MT", "x,5,2012-07-01 01:00:00,mt"]

EXPECTED_SLIDING = [
    ("2012-06-30 23:30:00", "MT", 2),
    ("2012-07-01 00:00:00", "MT", 3),
    ("2012-07-01 00:00:00", "RT", 1),
    ("2012-07-01 00:30:00", "MT", 1),
    ("2012-07-01 00:30:00", "RE", 1),
    ("2012-07-01 00:30:00", "RT", 1),
    ("2012-07-01 00:30:00", "mt", 1),
    ("2012-07-01 01:00:00", "RE", 1),
    ("2012-07-01 01:00:00", "mt", 1),
]


def interaction_table(spark):
    rows = [(1, line) for line in FILE_1] + [(2, line) for line in FILE_2]
    return spark.createDataFrame(rows, "file_no BIGINT, line STRING")


def window_rows(df):
    return [
        (r[0], r[1], r[2])
        for r in df.select(F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), "type", "count").collect()
    ]


def test_sliding_type_counts(spark):
    counts = iops.window_timeline(iops.type_counts(parse_interaction_lines(interaction_table(spark))))
    assert window_rows(counts) == EXPECTED_SLIDING


def test_sliding_counts_sum_to_twice_the_timed_rows(spark):
    parsed = parse_interaction_lines(interaction_table(spark))
    total = iops.type_counts(parsed).agg(F.sum("count")).first()[0]
    assert total == 2 * parsed.where(F.col("ts").isNotNull()).count()


def test_mentions_and_watch_list(spark):
    parsed = parse_interaction_lines(interaction_table(spark))
    assert sorted(spark_rows(iops.mentioned_users(parsed)), key=str) == sorted([(2,), (2,), (2,), (None,)], key=str)
    counts = iops.watchlist_counts(parsed, members_from_ids(spark, [1, 3, 9]))
    assert sorted((r.userA, r["count"]) for r in counts.collect()) == [(1, 3), (3, 1)]


def test_files_read_like_table_lines(spark, scratch):
    for no, lines in ((1, FILE_1), (2, FILE_2)):
        with open(os.path.join(scratch, f"{no}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    from_files = read_interactions(spark, scratch)
    assert_same_rows(spark_rows(from_files), spark_rows(parse_interaction_lines(interaction_table(spark))))


def test_blank_lines_are_rows_of_nulls(spark, scratch):
    lines = ["1,2,2012-07-01 00:05:00,RT", "", "  ", "3,4,2012-07-01 00:06:00,MT"]  # made up for the test
    with open(os.path.join(scratch, "1.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    table = parse_interaction_lines(spark.createDataFrame([(1, x) for x in lines], "file_no LONG, line STRING"))
    assert table.count() == 4
    assert table.where("userA is null and userB is null and ts is null and type is null").count() == 2
    assert_same_rows(spark_rows(read_interactions(spark, scratch)), spark_rows(table))
    stream = read_interactions(spark, scratch, streaming=True).writeStream.format("memory").queryName("blank_lines")
    stream.trigger(availableNow=True).option("checkpointLocation", os.path.join(scratch, "cp")).start().awaitTermination()
    assert_same_rows(spark_rows(spark.table("blank_lines")), spark_rows(table))


EDGES = ["1 2", "1 2", "1 3", "2 3", "3 2", "3 4", "5 6", "6 7", "8 8"]
JOIN_RANKS = {
    0: {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 8: 1},
    1: {2: 1, 3: 1.425, 4: 0.575, 6: 1, 7: 1, 8: 1},
    2: {2: 0.755625, 3: 1, 4: 0.755625, 7: 1, 8: 1},
    3: {2: 0.575, 3: 0.79228125, 4: 0.575, 8: 1},
}
PREGEL_RANKS = {
    1: [0.15, 0.29875, 0.32, 0.21375, 0.15, 0.2775, 0.2775, 0.2775],
    2: [0.15, 0.286, 0.4039375, 0.286, 0.15, 0.2775, 0.385875, 0.385875],
    3: [0.15, 0.3216734375, 0.3931, 0.3216734375, 0.15, 0.2775, 0.385875, 0.47799375],
}


def edge_lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line STRING")


def test_edge_tokenisations(spark):
    # Made-up edge-list lines covering comments, blanks, padding and leading zeros.
    lines = ["# Directed graph", "", "\t", " 5 6", "007 8 1.5", "9", "a b", "10  11 ", "12\t 13"]
    text = parse_text_edges(edge_lines(spark, lines))
    assert spark_rows(text.edges) == [
        ("#", "Directed"), ("", ""), ("", "5"), ("007", "8"), ("a", "b"), ("10", "11"), ("12", "13"),
    ]
    assert spark_rows(text.rejected) == [("",), ("9",)]
    numeric = parse_numeric_edges(edge_lines(spark, lines))
    assert spark_rows(numeric.edges) == [(7, 8), (10, 11), (12, 13)]
    assert spark_rows(numeric.rejected) == [("\t",), (" 5 6",), ("9",), ("a b",)]


WORD_LINES = ["a,b,c", "a,d", "d,e,f,g", "a", "x,y", "y,z", "q,q,q,q"]


def vertices(spark, lines):
    return parse_vertex_words(spark.createDataFrame(list(enumerate(lines)), "line_no BIGINT, line STRING"))


def test_word_graph_questions(spark):
    v = vertices(spark, WORD_LINES)
    found = wg.shared_word_pairs(v)
    edges = wg.sized_edges(found)
    pairs = {(r.src, r.dst) for r in edges.collect()}
    undirected = {(0, 1), (0, 3), (1, 2), (1, 3), (4, 5)}
    assert pairs == undirected | {(b, a) for a, b in undirected}
    assert wg.larger_source_edge_count(found).first().n_edges == 4
    counts = {r.id: r.n_neighbors for r in wg.neighbor_counts(edges).collect()}
    assert counts == {0: 2, 1: 3, 2: 1, 3: 2, 4: 1, 5: 1}
    avg = {r.id: r.avg_words for r in wg.avg_neighbor_words(edges).collect()}
    for k, x in {0: 1.5, 1: 8 / 3, 2: 2.0, 3: 2.5, 4: 2.0, 5: 2.0}.items():
        assert avg[k] == pytest.approx(x)
    assert wg.most_popular_vertex(edges).first().id == 1
    assert tuple(wg.most_popular_word(v).first()) == ("a", 3)
    assert tuple(wg.top_word_vertex_count(v).first()) == ("a", 3)
    flags = {r.id: r.has_word for r in wg.has_top_word(v).collect()}
    assert flags == {0: 1, 1: 1, 2: 0, 3: 1, 4: 0, 5: 0}
    comps = wg.word_graph_components(v)
    sizes = {r.component: r.size for r in cops.component_sizes(comps).collect()}
    assert sizes == {0: 4, 4: 2, 6: 1}
    assert cops.largest_component_size(comps).first().size == 4


def test_word_graph_ties_go_to_the_smallest_id(spark):
    v = vertices(spark, ["a", "a,b", "a,c"])
    assert wg.most_popular_vertex(wg.sized_edges(wg.shared_word_pairs(v))).first().id == 1


def test_word_splitting(spark):
    v = vertices(spark, ["a,b,,", ",a", "a,,b", ",,", ""])
    assert [r.words for r in v.orderBy("id").collect()] == [["a", "b"], ["", "a"], ["a", "", "b"], [], [""]]


def test_no_edges_means_no_top_rows(spark):
    v = vertices(spark, ["a", "b"])
    assert wg.most_popular_word(v).count() == 0
    assert wg.top_word_vertex_count(v).count() == 0
    assert wg.larger_source_edge_count(wg.shared_word_pairs(v)).first().n_edges == 0


DISK = {
    (1, "b"): "253 1 vda1 100 5 2000 300 50 7 4000 600 0 800 900",
    (1, "a"): "253 1 vda1 160 9 3001 350 90 8 7000 710 0 950 1060",
    (2, "b"): "253 1 vda1 10 0 500 40 5 0 900 70 0 90 110",
    (2, "a"): "253 1 vda1 2 0 100 9 1 0 200 20 0 25 29",
}
NET = {
    (1, "b"): "eth0: 1000 10 0 0 0 0 0 0 2000 20 0 0 0 0 0 0",
    (1, "a"): "eth0: 6001 61 0 0 0 0 0 0 9000 90 0 0 0 0 0 0",
    (2, "b"): "eth0: 500 5 0 0 0 0 0 0 700 7 0 0 0 0 0 0",
    (2, "a"): "eth0: 1500 15 0 0 0 0 0 0 3700 37 0 0 0 0 0 0",
}
HEADER = ["Inter-|   Receive   |  Transmit", " face |bytes    packets errs"]


def snapshot_tables(spark):
    disk, net = [], []
    for (host, phase), line in DISK.items():
        path = f"statistics/Part1/diskstats/diskstats{host}{phase}.txt"
        disk += [(path, 1, "   7       0 loop0 1 2 3 4 5 6 7 8 9 10 11"), (path, 2, "  " + line)]
    for (host, phase), line in NET.items():
        path = f"statistics/Part1/dev_stats/dev_stats{host}{phase}.txt"
        net += [(path, 1, HEADER[0]), (path, 2, HEADER[1]), (path, 3, "  " + line), (path, 4, "    lo: 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16")]
    schema = "snapshot_path STRING, line_no INT, line STRING"
    return spark.createDataFrame(disk, schema), spark.createDataFrame(net, schema)


def test_disk_reports(spark):
    disk, _ = snapshot_tables(spark)
    deltas = tm.disk_deltas(tm.disk_counters(disk))
    got = sorted((r.host_id, r.sectors_read, r.sectors_written, r.ms_reading, r.ms_writing) for r in deltas.collect())
    assert got == [(1, 1001, 3000, 50, 110), (2, 400, 700, 31, 50)]
    assert_same_rows(spark_rows(tm.snapshot_disk_deltas(disk)), spark_rows(deltas))
    assert tuple(tm.disk_averages(deltas).first())[1:] == (2, 700, 1850)
    assert tuple(tm.disk_averages(deltas, legacy=True).first())[1:] == (2, 40, 80)


def test_net_reports(spark):
    _, net = snapshot_tables(spark)
    deltas = tm.net_deltas(tm.net_counters(net))
    got = sorted((r.host_id, r.rx_bytes, r.tx_bytes, r.rx_packets, r.tx_packets) for r in deltas.collect())
    assert got == [(1, 5001, 7000, 51, 70), (2, 1000, 3000, 10, 30)]
    assert_same_rows(spark_rows(tm.snapshot_net_deltas(net)), spark_rows(deltas))
    assert tuple(tm.net_averages(deltas).first())[1:] == (2, 3000, 5000, 30, 50)
    assert tuple(tm.net_averages(deltas, legacy=True).first())[1:] == (2, 500, 1500, 5, 15)


def test_host_with_short_interface_line_is_kept(spark):
    # Made-up snapshots: the only host's line 3 breaks off after two counters in the second phase.
    lines = {"b": "eth0: 100 10 0 0 0 0 0 0 200 20 0 0", "a": "eth0: 150 15"}
    rows = [(f"statistics/Part1/dev_stats/dev_stats1{phase}.txt", 3, line) for phase, line in lines.items()]
    net = spark.createDataFrame(rows, "snapshot_path STRING, line_no INT, line STRING")
    deltas = tm.snapshot_net_deltas(net).select("run_id", "host_id", "rx_bytes", "tx_bytes", "rx_packets", "tx_packets")
    assert [tuple(r) for r in deltas.collect()] == [(1, 1, 50, None, 5, None)]
    assert tuple(tm.net_averages(deltas).first())[1:] == (1, 50, None, 5, None)
    assert [r.phase for r in tm.net_counters(net).collect()] == ["b"]


def test_resets_and_gaps(spark):
    disk, net = snapshot_tables(spark)
    assert spark_rows(tm.counter_resets(disk, net)) == [("disk", 1, 2)]
    gappy = disk.where(~F.col("snapshot_path").endswith("diskstats2a.txt"))
    assert spark_rows(tm.counter_snapshot_gaps(gappy, net)) == [("disk", 1, 2, True, False)]


def test_snapshot_files_read_back(spark, scratch):
    disk, net = snapshot_tables(spark)
    for table in (disk, net):
        for r in table.groupBy("snapshot_path").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("l")).collect():
            path = os.path.join(scratch, r.snapshot_path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as f:
                f.write("\n".join(x.line for x in r.l) + "\n")
    read = read_snapshot_files(spark, os.path.join(scratch, "statistics"))
    assert_same_rows(spark_rows(read), spark_rows(disk.unionByName(net)))


def test_vertex_has_word(spark):
    v = vertices(spark, WORD_LINES)
    flags = {r.id: r.has_word for r in wg.vertex_has_word(v, "y").collect()}
    assert flags == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_named_interface_counters(spark):
    _, net = snapshot_tables(spark)
    lo = tm.net_deltas(tm.net_counters(net, interface="lo"))
    assert [tuple(r)[2:] for r in lo.collect()] == [(0, 0, 0, 0), (0, 0, 0, 0)]


def test_dense_ids_follow_bucket_then_order(spark):
    from riverbank.sources.words import with_dense_ids

    df = spark.createDataFrame([("b", 2), ("a", 9), ("b", 1), ("a", 3)], "day STRING, pos INT")
    got = sorted((r.id, r.day, r.pos) for r in with_dense_ids(df, ["day"], "pos").collect())
    assert got == [(0, "a", 3), (1, "a", 9), (2, "b", 1), (3, "b", 2)]


def test_device_and_interface_resets(spark):
    disk, net = snapshot_tables(spark)
    assert spark_rows(tm.disk_device_resets(disk)) == [(1, 2, "vda1", ["sectors_read", "sectors_written"])]
    assert spark_rows(tm.net_interface_resets(net)) == []
    # Host 1's loopback receive bytes drop from 1 to 0; its other counters stay put.
    lower = F.when(
        F.col("snapshot_path").endswith("dev_stats1a.txt") & (F.col("line_no") == 4),
        F.lit("    lo: 0 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"),
    ).otherwise(F.col("line"))
    dropped = net.withColumn("line", lower)
    assert spark_rows(tm.net_interface_resets(dropped)) == [(1, 1, "lo", ["rx_bytes"])]
