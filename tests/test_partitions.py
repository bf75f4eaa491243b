"""Tasks stay small on large tables, and few on small ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbank import session
from riverbank.operators.reach import peeled
from riverbank.operators.runs import runs


def test_small_table_is_dealt_into_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert session.cut_lineage(session.spread(spark.range(10))).rdd.getNumPartitions() < 64
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_runs_of_many_points_are_found_in_many_tasks(spark):
    points = spark.range(100).select((F.col("id") % 7).alias("key"), F.col("id").alias("at"))
    found = runs(points, ["key"], "at", 7, 50, rows=100 * session.ROWS_AT_ONCE)
    assert found.rdd.getNumPartitions() == 100
    assert sorted(tuple(r) for r in found.collect()) == [(k, k, 98 + k if k < 2 else 91 + k, 15 if k < 2 else 14) for k in range(7)]


def test_long_chain_is_not_peeled_link_by_link(spark):
    chain = spark.range(60).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert peeled(chain).count() > 0
