"""Interval word files: one line per time interval, its frequent words separated by commas.

The interval (vertex) id is the 0-based line number.  Words are split the way the JVM's
``String.split(",")`` splits (see :func:`riverbank.functions.text.comma_words`) and are
compared exactly: case, white space and Unicode normal form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.functions.text import comma_words


def parse_vertex_words(lines: DataFrame, id_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Vertices ``(id, words, n_words)`` from numbered lines; repeats count in ``n_words``."""
    words = comma_words(F.col(line_col))
    return lines.select(
        F.col(id_col).cast("bigint").alias("id"),
        words.alias("words"),
        F.size(words).alias("n_words"),
    )


def with_dense_ids(df: DataFrame, bucket: list[str], order: str, id_col: str = "id") -> DataFrame:
    """Add gap-free 0-based ids in ``(bucket..., order)`` order.

    Rows are numbered within each bucket by ``row_number``; a running sum over the
    per-bucket row counts, in bucket order, offsets each bucket.  Only one row per bucket
    is aggregated on the side, never the rows themselves.  Each bucket is numbered by one
    task, so buckets must be bounded in size: input splits are (``maxPartitionBytes``),
    while a business key such as a day or a user may not be.
    """
    offsets = (
        df.groupBy(*bucket)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *bucket,
            (
                F.sum("_n").over(Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow))
                - F.col("_n")
            ).alias("_offset"),
        )
    )
    in_bucket = F.row_number().over(Window.partitionBy(*bucket).orderBy(order)) - 1
    return (
        df.withColumn("_pos", in_bucket)
        .join(offsets, bucket)
        .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_pos", "_offset")
    )


def number_rows(df: DataFrame, order: str, id_col: str, width: int = 1_000_000) -> DataFrame:
    """Add gap-free 0-based numbers in the order of the whole-number column ``order``, which has no repeats."""
    ranges = df.withColumn("_range", F.floor(F.col(order) / width))
    return with_dense_ids(ranges, ["_range"], order, id_col).drop("_range")


def frequent_words(posts: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` frequent words of every interval's posts: ``interval_no, words``.

    ``posts`` has ``interval_no, text``.  Words stand between blanks, line ends and commas;
    the more frequent one comes first, then the smaller one.  Intervals without words are
    left out.
    """
    words = posts.select("interval_no", F.explode(F.split("text", r"[ \t\n\r,]+")).alias("word")).where("word != ''")
    counts = words.groupBy("interval_no", "word").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("interval_no").orderBy(F.desc("n"), "word"))
    kept = counts.withColumn("place", place).where(F.col("place") <= most)
    listed = kept.groupBy("interval_no").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    return listed.select("interval_no", F.col("words.word").alias("words"))


def write_word_file(intervals: DataFrame, path: str) -> None:
    """Write ``interval_no, words`` as text, one line of comma-separated words per interval, in interval order."""
    lines = intervals.repartitionByRange("interval_no").sortWithinPartitions("interval_no")
    lines.select(F.array_join("words", ",")).write.text(path)


def with_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder numbered 0, 1, 2, ... in file order: ``(line_no, line)``.

    Scan partitions do not follow file order and ``monotonically_increasing_id`` has gaps,
    so lines are bucketed by the input split they come from (file path and block start);
    within a split the monotonic id follows line order, and :func:`with_dense_ids` turns
    that into a dense number.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_pos"),
    )
    numbered = with_dense_ids(raw, ["file_path", "block_start"], "scan_pos", "line_no")
    return numbered.select("line_no", "line")


def read_vertex_words(spark: SparkSession, path: str) -> DataFrame:
    """Vertices ``(id, words, n_words)`` straight from an interval word file."""
    return parse_vertex_words(with_line_numbers(spark, path))
