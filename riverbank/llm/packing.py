"""Best-fit packing of tokenised documents with a grouping genetic algorithm.

Documents longer than a sequence are cut; everything else is a bin-packing problem.  The
pieces are dealt at random into districts of a few thousand.  In each district several
islands evolve their own population of packings.  A child takes whole well-filled
sequences from one parent, drops the other parent's sequences that hold the same pieces,
and best-fits the pieces displaced by that.  Between epochs the islands of a district
exchange their best packings.  Only piece lengths take part in the evolution.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts
from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

LENGTH = 2048  # tokens of a sequence
DISTRICT = 2000  # pieces packed together
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 4, 4
VOCABULARY = "word_bpe_49k.json"


class WordTokens(dict):
    """Token ids of blank-separated words, as packed little-endian 32-bit integers.

    The vocabulary drops white space and never joins across it, so a text's ids are its
    words' ids in order, and each different word needs encoding only once.  Words of common
    scripts take the vocabulary's merges in a faster coder; others the tokenizer itself.
    """

    MOST = 500_000  # words remembered
    END = b"\xff"  # marks a word's end; it occurs in no UTF-8 text
    ASCII_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, vocabulary: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)["model"]
        # The vocabulary's printable stand-ins for bytes.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        own = lambda token: bytes(byte[c] for c in token.removesuffix("</w>")) + self.END * token.endswith("</w>")
        # Lower ranks merge first: a last byte with the end mark, then the merges in order.
        ranks = {bytes([b]): 256 + b for b in range(256)} | {bytes([b]) + self.END: b for b in range(255)}
        for merge in model["merges"]:
            ranks.setdefault(own("".join(merge if isinstance(merge, list) else merge.split(" "))), len(ranks) + 1)
        self.coder = Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        ids = {own(token): i for token, i in model["vocab"].items() if not token.startswith("<|")}
        self.ids = np.zeros(len(ranks) + 2, "<u4")
        for token, rank in ranks.items():
            self.ids[rank] = ids.get(token, 0)

    def __missing__(self, word: bytes) -> bytes:
        plain = b"<|" not in word and min(word) > 0x20  # neither special tokens nor control characters
        if plain and word.isascii():
            parts = self.ASCII_PARTS.findall(word.lower())
        else:
            text = word.decode("utf-8", "replace")
            if not plain or max(text) > "ɏ":  # the last Latin letter of the usual blocks
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                return self.setdefault(word, np.array(ids, "<u4").tobytes())
            parts = [p.encode() for p in self.PARTS.findall(unicodedata.normalize("NFC", text).lower())]
        ranks = [r for p in parts for r in self.coder._encode_single_piece(p + self.END)]
        return self.setdefault(word, self.ids[ranks].tobytes())

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.MOST:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The coder of a vocabulary, shared by the tasks of one worker."""
    return WordTokens(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Every document's ids followed by id 0, cut into pieces of at most ``length`` ids."""

    def cut(ids: list, texts: list[bytes]) -> dict[str, list]:
        coder = word_tokens(vocabulary)
        rows: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(ids, texts):
            data = coder.encode(text) + b"\0\0\0\0"
            for piece, at in enumerate(range(0, len(data), 4 * length)):
                part = data[at : at + 4 * length]
                for column, value in zip(rows.values(), (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                    column.append(value)
        return rows

    return map_texts(docs, "doc_id {id}, piece int, start long, length long, ids_crc32 long", cut)


def best_fit(sizes: np.ndarray, items: list[int], bins: list[list[int]], room: list[int], length: int) -> None:
    """Put ``items``, longest first, each into the fullest bin that still has room for it."""
    free = sorted((r, b) for b, r in enumerate(room))
    for i in sorted(items, key=lambda i: -sizes[i]):
        need = int(sizes[i])
        at = bisect_left(free, (need, -1))
        if at == len(free):
            bins.append([])
            room.append(0)
            left, b = length, len(bins) - 1
        else:
            left, b = free.pop(at)
        bins[b].append(i)
        room[b] = left - need
        insort(free, (room[b], b))


def fitness(bins: list[list[int]], sizes: np.ndarray, length: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, unevenly filled ones, which leave useful room."""
    fills = [int(sizes[b].sum()) / length for b in bins]
    return -len(bins), sum(f * f for f in fills)


def cross(a: list[list[int]], b: list[list[int]], sizes: np.ndarray, length: int, rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled sequences of ``a`` into ``b``; best-fit what they displace."""
    fill = [int(sizes[x].sum()) for x in a]
    good = [x for x, f in zip(a, fill) if f >= 0.99 * length and rng.random() < 0.5]
    taken = {i for x in good for i in x}
    kept = [x for x in b if taken.isdisjoint(x)]
    loose = [i for x in b if not taken.isdisjoint(x) for i in x if i not in taken]
    # The emptiest sequences are taken apart as well, so that their pieces find better places.
    kept.sort(key=lambda x: -int(sizes[x].sum()))
    cut = max(1, len(kept) // 10)
    loose += [i for x in kept[-cut:] for i in x]
    bins = [list(x) for x in good + kept[:-cut]]
    best_fit(sizes, loose, bins, [length - int(sizes[x].sum()) for x in bins], length)
    return bins


def evolve(sizes: np.ndarray, elites: list[list[list[int]]], length: int, seed: int) -> list[list[int]]:
    """One epoch of one island: the best packing found from ``elites`` and fresh ones.

    A packing without a sequence too many can't be improved and ends the search.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // length)
    population = list(elites)
    while len(population) < POPULATION and not any(len(p) == least for p in population):
        bins: list[list[int]] = []
        room: list[int] = []
        if population:  # a shuffled start in place of the longest-first one
            order = rng.permutation(len(sizes)).tolist()
            best_fit(sizes, order[: len(order) // 2], bins, room, length)
            best_fit(sizes, order[len(order) // 2 :], bins, room, length)
        else:
            best_fit(sizes, list(range(len(sizes))), bins, room, length)
        population.append(bins)
    rank = lambda p: fitness(p, sizes, length)
    population.sort(key=rank, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) == least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population[-1] = cross(population[int(a)], population[int(b)], sizes, length, rng)
        population.sort(key=rank, reverse=True)
    return population[0]


def pack_pieces(pieces: DataFrame, length: int = LENGTH, district: int = DISTRICT) -> DataFrame:
    """Give every row of ``pieces`` (any columns, with a ``length``) a ``sequence_id`` and ``offset``.

    No sequence exceeds ``length``; pieces lie in it without gaps, from offset 0.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces.withColumn("lot", F.rand(7)))  # written down, so the lots stay as drawn
    fields = [c for c in pieces.columns if c != "lot"]
    count = pieces.count()
    districts = max(1, -(-count // district))
    dealt = pieces.groupBy(F.floor(F.col("lot") * districts).alias("district")).agg(
        F.array_sort(F.collect_list(F.struct("lot", *fields))).alias("rows")
    )
    dealt = cut_lineage(dealt)
    state = dealt.select("district", F.col("rows")["length"].alias("sizes")).withColumn(
        "elites", F.array().cast("array<array<int>>")
    )
    tasks = max(spark.sparkContext.defaultParallelism, -(-districts * ISLANDS // 64))
    for epoch in range(EPOCHS):

        def run(frames: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for frame in frames:
                best = []
                for row in frame.itertuples():
                    sizes = np.asarray(row.sizes, np.int64)
                    elites = [_bins(np.asarray(e)) for e in row.elites]
                    bins = evolve(sizes, elites, length, 1000 * row.district + 10 * epoch + row.island)
                    place = np.zeros(len(sizes), np.int32)
                    for b, items in enumerate(bins):
                        place[items] = b
                    best.append((*fitness(bins, sizes, length), place))
                yield pd.DataFrame(
                    {"district": frame.district, "island": frame.island, "bins": [b[0] for b in best],
                     "fill": [b[1] for b in best], "best": [b[2] for b in best]}
                )

        islands = state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        islands = islands.repartition(tasks, "district", "island")
        packed = islands.mapInPandas(run, "district long, island int, bins int, fill double, best array<int>")
        # Every island goes on from the elites of all islands of its district, best first.
        elites = packed.groupBy("district").agg(
            F.reverse(F.array_sort(F.collect_list(F.struct("bins", "fill", "best"))))["best"].alias("elites")
        )
        state = cut_lineage(state.drop("elites").join(elites, "district"))

    # The place of every row within its district's best packing.
    placed = dealt.join(state.select("district", F.col("elites")[0].alias("place")), "district").select(
        "district", F.explode(F.arrays_zip("rows", "place")).alias("x")
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("lot", *fields).rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.select(
        *[F.col("x.rows")[c].alias(c) for c in ["lot", *fields]],
        (F.col("district") * (1 << 32) + F.col("x.place")).alias("sequence_id"),
    )
    offset = F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).cast("long")
    return rows.withColumn("offset", offset).drop("lot")


def _bins(place: np.ndarray) -> list[list[int]]:
    order = np.argsort(place, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(place[order])) + 1)]


def pack_documents(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Pack all documents into as few sequences of ``length`` tokens as the search finds.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row per
    piece; an empty or null text is the single end token 0.  Rows that repeat an id are
    packed like any others.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    return pack_pieces(token_pieces(id_and_text(docs, id_col, text_col), vocabulary, length), length)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
