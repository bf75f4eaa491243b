"""Previews of a written Parquet folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbank.sources.files import preview, read_parquet


def test_preview_is_the_first_rows_in_order(spark, scratch):
    path = f"{scratch}/feed"
    users = [None, 5, 3, -2, 5, 3, 9]
    spark.createDataFrame([(u,) for u in users], "userB int").repartition(3).write.parquet(path)
    first = lambda n: [r.userB for r in preview(read_parquet(spark, path), n, [F.col("userB").asc_nulls_last()]).collect()]
    assert first(4) == [-2, 3, 3, 5]
    assert first(20) == [-2, 3, 3, 5, 5, 9, None]
