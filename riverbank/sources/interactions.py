"""Interaction stream: headerless CSV files ``<file_no>.csv`` of ``userA,userB,timestamp,type``.

``userA`` acts on ``userB``; ``type`` is RT (retweet), MT (mention) or RE (reply).  The
schema is declared, never inferred, and ``from_csv`` parses the lines of files (batch or
streaming) and raw lines held in a table alike, so a line means the same thing on every
path:

* fields are split at commas; missing fields are null and fields past the fourth are
  ignored;
* an id is an optionally signed base-10 integer within 32 bits, else null;
* a timestamp is a valid ``yyyy-MM-dd HH:mm:ss`` time in UTC, else null (no lenient
  fallback parsing);
* an empty field is null; the type is otherwise kept exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.text import regex_tokens, strict_int

INTERACTION_DDL = "userA INT, userB INT, timestamp TIMESTAMP, type STRING"

# Reader options: plain comma splitting (quoting off), PERMISSIVE so a bad field becomes
# null instead of failing the job, and a strict UTC timestamp pattern.
INTERACTION_CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "quote": "",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "enableDateTimeParsingFallback": "false",
}

# File names the stream picks up; the number is the file's place in the feed.
FILE_NAME_PATTERN = r"^([0-9]+)\.csv$"


def parse_interaction_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed interactions from a table of raw lines ``(file_no, line)``, repeats kept.

    The parsed row is emitted through ``inline`` (a generator), so the CSV parser runs
    once per line: filters on the parsed fields cannot be pushed below a generator, where
    they would each re-run the parser.
    """
    row = F.from_csv(F.col(line_col), INTERACTION_DDL, INTERACTION_CSV_OPTIONS)
    return lines.select(F.col("file_no").cast("bigint").alias("file_no"), F.inline(F.array(row))).select(
        "file_no", "userA", "userB", F.col("timestamp").alias("ts"), "type"
    )


def read_interactions(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of ``<file_no>.csv`` interaction files with the declared schema.

    As a stream, new files are picked up in arrival order (the feed delivers them in
    ``file_no`` order); ``max_files_per_trigger`` bounds how many enter one micro-batch.
    ``file_no`` comes from the file name.  The files are read as lines, since Spark's CSV
    reader skips blank ones; here a blank line is a row of nulls.
    """
    reader = (spark.readStream if streaming else spark.read).option("pathGlobFilter", "*.csv")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file_no = F.regexp_extract(F.col("_metadata.file_name"), FILE_NAME_PATTERN, 1)
    lines = reader.text(folder).select(F.when(file_no != "", file_no.cast("bigint")).alias("file_no"), "value")
    return parse_interaction_lines(lines, "value")


def rejected_interaction_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are malformed (not exactly four fields) or hold a field that fails to parse.

    The parsed row is referenced once, as the single element of an array tested with
    ``exists``; written as four separate null tests, the optimizer would inline the CSV
    parser into the filter four times.
    """
    parsed = F.from_csv(F.col(line_col), INTERACTION_DDL, INTERACTION_CSV_OPTIONS)
    has_null = F.exists(
        F.array(parsed),
        lambda r: r["userA"].isNull() | r["userB"].isNull() | r["timestamp"].isNull() | r["type"].isNull(),
    )
    bad = (F.size(regex_tokens(F.col(line_col), ",")) != 4) | has_null
    return lines.where(bad).select(F.col("file_no").cast("bigint").alias("file_no"), F.col(line_col).alias("line"))


def feed_file_profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per feed file: ``file_no, n_lines, n_rejected, n_mentions, first_ts, last_ts``.

    One pass and one aggregation (combined map-side) per file: the parsed row and the
    field count come out of a generator, so the parser runs once per line.  Rejected lines
    are those of :func:`rejected_interaction_lines`; mentions are lines of type exactly
    'MT'; the times span the parsed timestamps.
    """
    parsed = F.from_csv(F.col(line_col), INTERACTION_DDL, INTERACTION_CSV_OPTIONS)
    n_fields = F.size(regex_tokens(F.col(line_col), ","))
    rows = lines.select(
        F.col("file_no").cast("bigint").alias("file_no"),
        F.inline(F.array(F.struct(parsed.alias("r"), n_fields.alias("n_fields")))),
    )
    r = F.col("r")
    bad = (
        (F.col("n_fields") != 4)
        | r["userA"].isNull()
        | r["userB"].isNull()
        | r["timestamp"].isNull()
        | r["type"].isNull()
    )
    return rows.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad).alias("n_rejected"),
        F.count_if(r["type"] == F.lit("MT")).alias("n_mentions"),
        F.min(r["timestamp"]).alias("first_ts"),
        F.max(r["timestamp"]).alias("last_ts"),
    )


def parse_watch_lists(watch_lists: DataFrame) -> DataFrame:
    """Watch-list members ``(list_id, userA)``.

    ``user_ids`` is a comma-separated list as typed on a command line: tokens are trimmed
    of spaces, tokens that are not 32-bit integers are ignored and repeats collapse.
    """
    token = F.trim(F.col("token"))
    return (
        watch_lists.select("list_id", F.explode(F.split("user_ids", ",", -1)).alias("token"))
        .select(F.col("list_id").cast("bigint").alias("list_id"), strict_int(token).alias("userA"))
        .where(F.col("userA").isNotNull())
        .distinct()
    )


def members_from_ids(spark: SparkSession, ids: list[int]) -> DataFrame:
    """A one-list member table from typed ids (the command-line form of a watch list)."""
    rows = sorted({int(i) for i in ids})
    return spark.createDataFrame([(0, i) for i in rows], "list_id BIGINT, userA INT")

