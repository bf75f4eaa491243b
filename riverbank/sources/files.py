"""Parquet tables, SQL over named views, previews and text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.sources.versions import read_versions, versions


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder, or the last complete version in a folder of versions."""
    found = versions(spark, path)
    return read_versions(spark, found[-1:]) if found else spark.read.parquet(path)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the rows are the first under that order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def rank_report(ranks: DataFrame, style: str = "tab", id_col: str = "id", rank_col: str = "rank") -> DataFrame:
    """One text line per ranked vertex.

    ``style='tab'`` gives ``id<TAB>rank``; ``style='sentence'`` gives ``id has rank: rank.``
    Ranks are printed with Spark's double formatting.
    """
    rank_text = F.col(rank_col).cast("string")
    if style == "tab":
        line = F.concat_ws("\t", F.col(id_col).cast("string"), rank_text)
    elif style == "sentence":
        line = F.format_string("%s has rank: %s.", F.col(id_col).cast("string"), rank_text)
    else:
        raise ValueError(f"unknown report style {style!r}")
    return ranks.select(line.alias("value"))


def write_text_report(lines: DataFrame, path: str) -> str:
    """Write a one-column text DataFrame as a folder of text files and return the path."""
    lines.write.mode("errorifexists").text(path)
    return path
