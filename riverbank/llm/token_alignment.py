"""Aligns the tokens of two vocabularies over the same text.

Both token lists are laid over the text's bytes.  Where a token of each ends at the same
byte, the text is cut; what lies between two cuts is a group of tokens that stand for the
same bytes.  Within a group every token is linked to those of the other list that it
overlaps.  How often each pair of ids is linked in the whole corpus then tells which token
of one vocabulary best matches a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts
from riverbank.session import scratch_path
from riverbank.sources.files import read_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
COMMON_PAIRS = 500_000  # id pairs whose counts are sent to every task, at most
_ID = 1 << 32


def ends_to_index(sizes: Iterable[int]) -> dict[int, int]:
    """For each byte at which a token ends, how many tokens end up to there."""
    return dict(zip(accumulate(sizes), count(1)))


def cut_groups(
    ids_a: list[int], sizes_a: list[int], ids_b: list[int], sizes_b: list[int]
) -> tuple[list[int], list[str], list[int], list[int]]:
    """Groups and links of two token lists, given by ids and sizes in bytes, that spell the same bytes.

    Returns the byte at which each group ends, the group's ids of both lists as ``a1,a2|b1``,
    all links, and how many links there are up to each group's end.  A link is a pair of ids
    whose tokens overlap in at least one byte, as one number.
    """
    index_a, index_b = ends_to_index(sizes_a), ends_to_index(sizes_b)
    shared = sorted(index_a.keys() & index_b.keys())
    groups, links, linked, a, b = [], [], [], 0, 0
    for next_a, next_b in zip(map(index_a.__getitem__, shared), map(index_b.__getitem__, shared)):
        if next_a - a == next_b - b == 1:
            groups.append(f"{ids_a[a]}|{ids_b[b]}")
            links.append(ids_a[a] * _ID + ids_b[b])
        else:
            groups.append(",".join(map(str, ids_a[a:next_a])) + "|" + ",".join(map(str, ids_b[b:next_b])))
            i, j, left_a, left_b = a, b, sizes_a[a], sizes_b[b]
            while i < next_a and j < next_b:
                links.append(ids_a[i] * _ID + ids_b[j])
                ahead = left_a - left_b
                if ahead <= 0:
                    i += 1
                    left_a = sizes_a[i] if i < next_a else 0
                else:
                    left_a = ahead
                if ahead >= 0:
                    j += 1
                    left_b = sizes_b[j] if j < next_b else 0
                else:
                    left_b = -ahead
        linked.append(len(links))
        a, b = next_a, next_b
    return shared, groups, links, linked


class Aligner:
    """Encodes texts by a byte-level vocabulary and a piece model, and aligns the tokens.

    Neither vocabulary has a token that goes on after a non-blank into a space, so a text may
    be cut before each space that follows a non-blank, and every word is aligned only once.
    """

    MOST, LONGEST = 400_000, 64  # words remembered, and characters of the longest one
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # The byte vocabulary's printable stand-ins for bytes.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        described = json.loads(byte_vocabulary)
        special = {t["content"] for t in described["added_tokens"]}
        # Ids follow the order of the merges, so they serve as their ranks.
        ranks = {bytes(byte[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.a = Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = {
            i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        }

        self.size_a = {i: len(token) for i, token in self.bytes_a.items()}
        self.size_b = {i: len(token) for i, token in self.bytes_b.items()}
        self.seen: dict[str, tuple | None] = {}

    def words(self, text: str) -> list[str]:
        """The words that, each after a space, make up a space and ``text``.

        White space after white space stays in one word with it, as does a space at the end.
        """
        out: list[str] = []
        for word in text.split(" "):
            if out and (not out[-1] or out[-1][-1].isspace()):
                out[-1] += " " + word
            else:
                out.append(word)
        if len(out) > 1 and not out[-1]:
            out.pop()
            out[-1] += " "
        return out

    def align_words(self, words: list[str], ids_b: list[list[int]]) -> list[tuple | None]:
        """For a space and each word: numbers of tokens and groups, the groups and the links; None if bytes get lost.

        All words are aligned as one text, so none but the last may end in white space.
        """
        text = " " + " ".join(words)
        ids_a, all_b = self.a.encode_ordinary(text), [*chain.from_iterable(ids_b)]
        if b"".join(map(self.bytes_b.__getitem__, all_b)) != text.encode():
            if len(words) == 1:
                return [None]
            half = len(words) // 2
            return self.align_words(words[:half], ids_b[:half]) + self.align_words(words[half:], ids_b[half:])
        sizes_a = [*map(self.size_a.__getitem__, ids_a)]
        ends, groups, links, linked = cut_groups(ids_a, sizes_a, all_b, [*map(self.size_b.__getitem__, all_b)])
        tokens_a, places = ends_to_index(sizes_a), dict(zip(ends, count(1)))
        out, end, a, group, link = [], 0, 0, 0, 0
        for word, own_b in zip(words, ids_b):
            end += 1 + (len(word) if word.isascii() else len(word.encode()))
            next_a, next_group = tokens_a[end], places[end]
            next_link = linked[next_group - 1]
            out.append((next_a - a, len(own_b), next_group - group, ";".join(groups[group:next_group]), tuple(links[link:next_link])))
            a, group, link = next_a, next_group, next_link
        return out

    def align(self, text: str) -> dict:
        """Counts, groups and links of one text; all zero and empty if it has no tokens."""
        words = self.words(text) if text else []
        if len(self.seen) > self.MOST:
            self.seen.clear()
        new = [*set(words).difference(self.seen)]
        if new:
            if words[-1][-1:].isspace() and words[-1] not in self.seen:  # only a text's last word can end in white space
                new.remove(words[-1])
                new.append(words[-1])
            self.seen.update(zip(new, self.align_words(new, self.b.encode(new, num_threads=1))))
        found = [*map(self.seen.__getitem__, words)]
        for word in new:
            if len(word) > self.LONGEST:
                del self.seen[word]
        if not found or None in found:
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "pairs": Counter()}
        n_a, n_b, n_groups, groups, links = zip(*found)
        return {
            "n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "groups": ";".join(groups),
            "pairs": Counter(chain.from_iterable(links)),
        }


@lru_cache(2)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, shared by the tasks of one worker."""
    return Aligner(byte_vocabulary, piece_model)


def align_tokens(
    docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str, id_col: str = "doc_id", text_col: str = "text",
    digest: bool = False,
) -> DataFrame:
    """Token groups of every text: ``doc_id, n_a, n_b, groups, n_groups, pairs``, one row for each row.

    ``groups`` lists each group's ids of both vocabularies, as ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` its SHA-256; ``pairs`` lists the linked ids with the number of their links.
    Each text is read with a space before it.  Null and empty texts have no tokens, nor do
    texts that a vocabulary can't give back byte by byte.
    """
    with open(byte_vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(piece_model_path, "rb") as file:
        model = file.read()

    def run(ids: list, data: list[bytes]) -> dict[str, list]:
        both = aligner(vocabulary, model)
        rows = [both.align(t.decode("utf-8", "replace")) for t in data]
        groups = [r["groups"] for r in rows]
        if digest:
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        return {
            "doc_id": ids, "groups": groups, "pairs": [list(r["pairs"].keys()) for r in rows],
            "times": [list(r["pairs"].values()) for r in rows], **{c: [r[c] for r in rows] for c in ("n_a", "n_b", "n_groups")},
        }

    schema = "doc_id {id}, n_a long, n_b long, groups string, n_groups long, pairs array<long>, times array<int>"
    return map_texts(id_and_text(docs, id_col, text_col), schema, run, at_once=128)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair in the whole corpus: ``pair, count, best``.

    ``best`` tells whether no other pair with the same id of the second vocabulary has more.
    """
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = linked.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count"))
    second = F.col("pair") % _ID
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))  # as many rows as the vocabulary
    return counts.join(F.broadcast(most), second == F.col("second")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(spark: SparkSession, aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Sets every text's links against the corpus: the columns of ``aligned`` with ``n_links, n_best, count_sum``.

    ``n_best`` counts the links whose pair is the best for its second id, ``count_sum`` adds
    up the pairs' counts.  Counts that fewer than ``common`` pairs can reach are broadcast;
    only the links of rarer pairs are shuffled.
    """
    path = scratch_path(spark, "token-alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    pair_counts(texts).write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    links = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    often = F.col("count") > links // common
    linked = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")
    )
    # The second join meets only the links that the first one left open.
    found = linked.join(F.broadcast(counts.where(often)), "pair", "left")
    sums = lambda rows: rows.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    rare = found.where("count is null").select("row", "pair", "times").join(counts.where(~often), "pair")
    both = sums(found.where("count is not null")).union(sums(rare))
    names = ["n_links", "n_best", "count_sum"]
    totals = both.groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    return texts.join(totals, "row", "left").select(*aligned.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in names])


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL), digest=True)
    return score_links(spark, aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
