"""Secret scans with corpus-wide ownership frequency, in built-in Spark functions only.

Patterns find credentials of known form.  Beyond them, any long random-looking token may be
a credential or a widely copied example.  Hashes of all such values, found by pattern or
not, are counted over distinct repositories and owners: a value that only one owner has
looks live, however often it is copied there; one that several owners share is an example.
Every span found by pattern is reported with that verdict, other tokens only if they look
live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

ASSIGN = (
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"  # greedy runs of 24 and more are the same as all runs less the short ones
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FOUND = "array<struct<start:int,rank:int,end:int,kind:string,value:string,owners:long,repositories:long,live:boolean>>"


def _spans(text: Column, kind: str, pattern: str, good) -> Column:
    """Matches of ``pattern`` as ``(start, end, kind, value)`` structs, in order.

    Spark returns the matches and the pieces between them, not their places; the places are
    running sums of both lengths, in code points.  They are added up in about as many
    stretches as a stretch has matches, since appending to one long list copies it each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(found.alias("value"), between.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), acc).otherwise(
            F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))
        )


    def cut(pairs: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pairs), width), lambda i: F.slice(pairs, i, width))

    stretches = F.flatten(F.transform(F.array(pairs), cut))  # as a lambda's argument, the pairs are worked out once

    def append(done: Column, stretch: Column) -> Column:
        last = F.struct(F.element_at(done, -1)["at"].alias("at"), start["out"].alias("out"))
        return F.concat(done, F.array(F.aggregate(stretch, last, step)))

    every = F.aggregate(stretches, F.array(start), append, lambda done: F.flatten(F.transform(done, lambda d: d["out"])))
    spans = F.filter(every, good)
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _in_order(spans: Column) -> Column:
    """By start, then kind in the order assign, access, hex, owned."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "owned"))), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"], s["value"]))
    return F.array_sort(keyed)


def _without_covered(spans: DataFrame) -> DataFrame:
    """Leave out tokens that overlap a span found by pattern in the same row."""
    by_pattern = F.col("span.kind") != "owned"
    window = lambda order: Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.max(F.when(by_pattern, F.col("span.end"))).over(window(F.asc("span.start")))
    begins = F.min(F.when(by_pattern, F.col("span.start"))).over(window(F.desc("span.start")))
    covered = (F.coalesce(ended, F.lit(0)) > F.col("span.start")) | F.coalesce(begins < F.col("span.end"), F.lit(False))
    return spans.withColumn("covered", covered).where(by_pattern | ~F.col("covered")).drop("covered")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str | None = None,
    owner_col: str = "source",
) -> DataFrame:
    """Secrets of every document as arrays of structs.

    Returns ``doc_id, base, owned`` for every row.  A struct holds ``start, rank, end, kind,
    value``, with places in code points and ends exclusive, then in how many ``owners`` and
    ``repositories`` its secret occurs and whether it looks ``live``, as a single owner has
    it.  ``base`` holds assignments to a secret's usual names (value of 6 or more
    characters), access keys (20 or more) and hexadecimal strings (24 or more), live or not.
    ``owned`` holds further random-looking tokens that look live, outside the base spans.
    Without a ``repository_col`` every different text is a repository, so copies of a page
    count once.  A null text counts as empty; a null owner or repository counts as one of
    its own.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    value_size = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6
    long = lambda s: F.length(s["value"]) >= 20
    random_looking = lambda s: (
        s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & ~s["value"].rlike(r"(.)\1{4}")
    )
    base = F.concat(
        _spans(text, "assign", ASSIGN, value_size),
        _spans(text, "access", ACCESS, long),
        _spans(text, "hex", HEX, long),
    )
    repository = docs[repository_col].cast("string") if repository_col else F.sha2(text, 256)
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[id_col].alias("doc_id"),
        F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(docs[owner_col].cast("string"), F.lit("")).alias("owner"),
        base.alias("base"),
        _spans(text, "owned", TOKEN, random_looking).alias("tokens"),
    )
    every = _in_order(F.concat("base", "tokens"))
    # Written down, so that texts are searched once and rows stay as numbered.
    scanned = cut_lineage(scanned.select("row", "doc_id", "repository", "owner", every.alias("spans")))
    span = F.col("span")
    # An assigned value is the same secret as the bare one, whatever name it is assigned to.
    secret = F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])
    spans = _without_covered(scanned.select("row", "repository", "owner", F.explode("spans").alias("span"))).withColumn("hash", F.sha2(secret, 256))
    use = spans.groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    judged = F.struct("span.*", "owners", "repositories", (F.col("owners") == 1).alias("live"))
    found = spans.join(use.repartition("repositories", "hash"), "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(judged)).cast(FOUND).alias("found")
    )
    rows = scanned.select("row", "doc_id").join(found, "row", "left")
    return rows.withColumn("found", F.coalesce("found", F.array().cast(FOUND))).select(
        "doc_id",
        F.filter("found", lambda s: s["kind"] != "owned").alias("base"),
        F.filter("found", lambda s: (s["kind"] == "owned") & s["live"]).alias("owned"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, and all spans.

    ``owners``, ``repositories`` and ``verdicts`` list, in the order of ``spans``, who else has each.
    """
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("base", "owned"))
    of_each = lambda value: F.array_join(F.transform(every, value), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        F.size("owned").cast("long").alias("n_owned"),
        of_each(lambda s: s["owners"].cast("string")).alias("owners"),
        of_each(lambda s: s["repositories"].cast("string")).alias("repositories"),
        of_each(lambda s: F.when(s["live"], "live").otherwise("example")).alias("verdicts"),
    )
