"""Document fingerprints from prefix polynomial hashes.

With the hash of every prefix at hand, the hash of any span takes constant time, so two
spans are compared without reading them and the longest common extension of two places is
found by binary search.  A fingerprint keeps a ladder of such hashes, of prefixes and of
suffixes at regular lengths, and two ladders are searched the same way, which gives the
common start and end.  It also keeps a sample of the hashes of all short spans, chosen by
their content, so that two texts choose alike: the part of it that both have tells how much
they share at any place.  The likeness of two texts is the larger of both shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riverbank.llm.text import id_and_text, mix
from riverbank.sources.files import read_table

PRIME = (1 << 31) - 1
BASES = (1_000_003, 69_069_069)
RUNGS = 32  # at most, of each ladder
SPAN = 16  # code points of a sampled span
SAMPLE = 128  # spans kept at most


@lru_cache(8)  # texts of different lengths take turns
def _powers(size: int) -> np.ndarray:
    """Powers of the bases, and in the last row of the first base's inverse."""
    bases = (*BASES, pow(BASES[0], -1, PRIME))
    out = np.ones((len(bases), size), np.uint64)
    for row, base in zip(out, bases):
        done = 1
        while done < size:  # doubling: the next stretch is the last one times a power
            step = min(done, size - done)
            row[done : done + step] = row[:step] * np.uint64(pow(base, done, PRIME)) % np.uint64(PRIME)
            done += step
    return out


class PrefixHashes:
    """Prefix arrays of a text's code points under two bases, modulo a prime."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        *powers, self.inverse = _powers(1 << max(12, self.size.bit_length()))[:, : self.size]
        self.sums = np.zeros((len(BASES), self.size + 1), np.uint64)
        # Terms are below 2^31, so sums over 2^32 code points fit; they are reduced when read.
        for row, power in zip(self.sums, powers):
            np.cumsum(codes * power % np.uint64(PRIME), out=row[1:])

    def span(self, start: int, end: int) -> int:
        """Hash of the code points from ``start`` to ``end``; equal spans have equal hashes."""
        value = 0
        for base, row in zip(BASES, self.sums):
            raw = (int(row[end]) - int(row[start])) % PRIME
            value = value << 31 | raw * pow(base, -start, PRIME) % PRIME
        return value

    def spans(self, length: int) -> np.ndarray:
        """Hashes, under the first base, of all spans of ``length`` code points in order."""
        raw = (self.sums[0, length:] - self.sums[0, : self.size + 1 - length]) % np.uint64(PRIME)
        return raw * self.inverse[: len(raw)] % np.uint64(PRIME)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common run that begins at ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str) -> str:
    """``size.hash.prefixes.suffixes.sample`` in hexadecimal; equal texts have equal fingerprints.

    The ladders hold the hashes of the first and last ``step``, ``2 * step``, ... code
    points, where ``step`` is the smallest power of two that needs at most 32 rungs.  The
    sample holds the smallest of the scattered hashes of all spans of 16 code points, at most
    128 of them.
    """
    hashes, n = PrefixHashes(text), len(text)
    step = _step(n)
    rungs = range(step, n + 1, step)
    prefixes = "".join(f"{hashes.span(0, k) & 0xFFFFFFFF:08x}" for k in rungs)
    suffixes = "".join(f"{hashes.span(n - k, n) & 0xFFFFFFFF:08x}" for k in rungs)
    return f"{n:x}.{hashes.span(0, n):016x}.{prefixes}.{suffixes}.{_sample(hashes)}"


def _sample(hashes: PrefixHashes) -> str:
    if not hashes.size:
        return ""
    found = np.sort(hashes.spans(min(SPAN, hashes.size)))
    # Each occurrence of a span counts as a different one, so repeated stretches weigh by their length.
    place = np.arange(len(found), dtype=np.uint64)
    place[1:] -= np.maximum.accumulate(np.where(found[1:] != found[:-1], place[1:], np.uint64(0)))
    ranks = mix(found | place << np.uint64(31))
    if len(ranks) > SAMPLE:
        ranks = np.partition(ranks, SAMPLE)[:SAMPLE]
    return (np.sort(ranks) >> np.uint64(32)).astype(">u4").tobytes().hex()


def _sampled_share(n: int, one: str, m: int, two: str) -> float:
    """Estimated share of the longer text's spans that the other has too, for different texts."""
    a, b = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (one, two))
    least = sorted(a | b)[:SAMPLE]  # an even sample of the spans of both texts
    both = sum(h in a and h in b for h in least) / len(least)
    n, m = max(1, n - SPAN + 1), max(1, m - SPAN + 1)
    return min(both / (1 + both) * (n + m), n, m, max(n, m) - 1) / max(n, m)


def _step(n: int) -> int:
    return 1 << max(0, (-(-n // RUNGS) - 1).bit_length())


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the share of the longer text that the other one has too, at any place.

    Read from the fingerprints alone, so it may be off by some hundredths.  A change in the
    middle of shared text costs the spans of 16 code points that it touches.
    """
    if a == b:
        return 1.0
    (n, _, *ladders, one_sample), (m, _, *others, two_sample) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    steps = _step(n), _step(m)
    step = max(steps)
    shared = 0
    for one, two in zip(ladders, others):
        rung = lambda ladder, own, k: ladder[8 * (k * step // own - 1) :][:8]
        low, high = 0, min(n, m) // step
        while low < high:  # all rungs up to the first difference agree
            middle = (low + high + 1) // 2
            if rung(one, steps[0], middle) == rung(two, steps[1], middle):
                low = middle
            else:
                high = middle - 1
        shared += low * step
    return max(min(shared, n, m) / max(n, m), _sampled_share(n, one_sample, m, two_sample))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``doc_id, text`` into id ranges, one for each partition, sorted and followed by the next range's first row.

    That row is marked ``ahead``; the last range is followed by the very first row.
    """
    shares = [i / parts for i in range(1, parts)]
    bounds = np.array(docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0] or []) if shares else np.array([])

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right"))

    firsts = docs.select(part_of("doc_id").alias("part"), "doc_id").groupBy("part").agg(F.min("doc_id")).collect()
    firsts = sorted((r[0], r[1]) for r in firsts)  # one id for each part
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<long>")
    def slots(ids: pd.Series) -> pd.Series:  # twice the part, plus one for the row ahead
        own = 2 * np.searchsorted(bounds, ids, "right")
        return pd.Series([[o, 2 * before[i] + 1] if i in before else [o] for i, o in zip(ids, own.tolist())])

    return (
        docs.select("doc_id", "text", F.explode(slots("doc_id")).alias("slot"))
        .select("doc_id", "text", F.floor(F.col("slot") / 2).cast("int").alias("part"), (F.col("slot") % 2 == 1).alias("ahead"))
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", "ahead", "doc_id", "text")
    )


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare.

    In the edited text, the last quarter of the code points gives way to as many from the
    start of the next document by id (or all it has); the last document is followed by the
    first.  Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text counts as empty.  Ids are whole numbers; rows
    that repeat one follow each other in order of their texts.
    """
    texts = id_and_text(docs, id_col, text_col)
    # Input splits have a bounded size, so the ranges grow in number and not in size.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * docs.rdd.getNumPartitions())
    ddl = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    arrow = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for at in range(batch.num_rows):
                doc_id, text, part, ahead = (column[at].as_py() for column in batch.columns)
                own = fingerprint(text)
                if last and last[2] == part:
                    old_id, old, _, old_print = last
                    cut = len(old) // 4
                    edited = old[: len(old) - cut] + text[:cut]
                    new_print = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((old_id, len(old), digest, old_print, new_print, likeness(old_print, new_print), likeness(old_print, own)))
                last = None if ahead else (doc_id, text, part, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return with_next(texts, parts).mapInArrow(run, ddl)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
