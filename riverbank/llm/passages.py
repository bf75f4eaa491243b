"""Removal of repeated passages with super-k-mer partitioning.

A window is ``WINDOW`` consecutive words.  Its minimiser is the smallest hash among the
short word runs in it, so equal windows have equal minimisers, and most neighbouring
windows share theirs.  Windows in a row with the same minimiser travel as one packed string
to the minimiser's bucket, where sorting counts every window exactly.  A minimiser that
occurs once in the corpus cannot belong to a repeated window, so only strings whose
minimiser occurs again are sent at all.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts, span_hashes, word_hashes
from riverbank.session import cut_lineage
from riverbank.sources.files import read_table

WINDOW = 35  # words
RUN = 8  # words of a minimiser
HOT = 20_000  # places of one minimiser; its windows are then dealt out singly
BUCKET = 20_000  # strings counted together, on average


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser of every window, and the hash at every place that is some window's minimiser."""
    runs = span_hashes(words, run) >> np.uint64(1)
    width = window - run + 1
    if len(runs) < width:
        return runs[:0], runs[:0]
    least = _slide(runs, width, np.minimum)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return least, runs[runs == _slide(around, width, np.maximum)]


def count_windows(texts: list[bytes], times: list[int], window: int) -> list[list[int]]:
    """For each packed string, the places of windows that occur more than once in all of them.

    String ``i`` stands for ``times[i]`` occurrences.  Ranks of single words are sorted into
    ranks of 2, 4, ... and at last ``window`` words, so equal ranks mean equal windows.
    """
    words = [t.split(b" ") for t in texts]
    sizes = np.array([len(w) for w in words])
    ranks = pd.factorize(np.array(list(chain.from_iterable(words)), dtype=object))[0].astype(np.int64)
    done = 1
    while done < window:
        step = min(done, window - done)
        later = np.concatenate([ranks[step:] + 1, np.zeros(step, np.int64)])
        ranks = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1]
        done += step
    of = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(ranks)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = place <= sizes[of] - window
    seen = np.bincount(ranks[whole], np.array(times)[of[whole]], minlength=len(ranks) + 1)
    again = whole & (seen[ranks] > 1)
    ends = np.searchsorted(of[again], np.arange(1, len(texts)))
    return [x.tolist() for x in np.split(place[again], ends)]


def remove_repeated(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    run: int = RUN,
    hot: int = HOT,
) -> DataFrame:
    """Take out each word covered by a window that also starts elsewhere in the corpus.

    Returns ``doc_id, n_words, n_removed, kept`` for every row; ``kept`` is the remaining
    words, joined by one blank.  All windows are judged on the texts as given.  A null text
    has no words; a text shorter than a window loses none.  Rows may repeat an id only with
    the same text; they count as two texts.  Rows without an id are left out.
    """
    # The same filter everywhere lets both joins below share one shuffle of the texts.
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def places(ids: list, data: list[bytes]) -> dict[str, list]:
        found = [minimisers(word_hashes(t), window, run)[1].astype(np.int64).tolist() for t in data]
        return {"doc_id": ids, "found": found}

    found = cut_lineage(map_texts(texts, "doc_id {id}, found array<long>", places).where(F.size("found") > 0))
    rows = found.select("doc_id", F.explode("found").alias("minimiser"))
    again = rows.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select("minimiser", (F.col("n") > hot).alias("hot"))
    # Dealt out again, the counts reach the join by a plain shuffle, so Spark can split a
    # minimiser that much of the table shares.
    wanted = (
        rows.distinct().join(again.repartition("hot", "minimiser"), "minimiser")
        .groupBy("doc_id").agg(F.collect_list(F.struct("minimiser", "hot")).alias("wanted"))
    )

    def cut(batches):
        for frame in batches:
            out = []
            for doc_id, text, flags in zip(frame.doc_id, frame.text, frame.wanted):
                data = text.encode("utf-8", "replace")
                least = minimisers(word_hashes(data), window, run)[0].astype(np.int64)
                words = data.split()
                hot_ones = {f["minimiser"]: f["hot"] for f in flags}
                edges = np.flatnonzero(np.diff(least, prepend=-1, append=-1)).tolist()
                for start, end in zip(edges, edges[1:]):
                    one = int(least[start])
                    if one in hot_ones:
                        step = 1 if hot_ones[one] else end - start
                        for at in range(start, end, step):
                            out.append((doc_id, at, one, hot_ones[one], b" ".join(words[at : at + step + window - 1])))
            yield pd.DataFrame(out, columns=["doc_id", "start", "minimiser", "hot", "packed"])

    strings = texts.join(wanted, "doc_id").mapInPandas(
        cut, f"doc_id {id_type}, start int, minimiser long, hot boolean, packed binary"
    )
    key = F.struct(F.xxhash64("packed").alias("a"), F.xxhash64(F.lit(1), "packed").alias("b"))
    # A single window of a hot minimiser is its own bucket key: equal windows still meet.
    to = F.when(F.col("hot"), F.xxhash64("packed")).otherwise(F.col("minimiser"))
    buckets = 1 + (rows.count() // BUCKET) // 4
    distinct = strings.groupBy(to.alias("to"), "packed").agg(F.count(F.lit(1)).alias("times"))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        hits = count_windows(frame.packed.tolist(), frame.times.tolist(), window)
        return pd.DataFrame({"a": frame.a, "b": frame.b, "hits": hits})

    hits = (
        distinct.select("times", "packed", key.alias("key"), F.pmod("to", F.lit(buckets)).alias("bucket"))
        .select("times", "packed", "key.a", "key.b", "bucket")
        .groupBy("bucket").applyInPandas(count, "a long, b long, hits array<int>")
        .where(F.size("hits") > 0)
    )
    repeated = (
        strings.select("doc_id", "start", key.alias("key")).select("doc_id", "start", "key.a", "key.b")
        .join(hits, ["a", "b"])
        .groupBy("doc_id").agg(F.flatten(F.collect_list(F.transform("hits", lambda h: h + F.col("start")))).alias("starts"))
    )

    def strip(batches):
        for frame in batches:
            out = []
            for doc_id, text, starts in zip(frame.doc_id, frame.text, frame.starts):
                words = text.encode("utf-8", "replace").split()
                total = len(words)
                if starts is not None:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, np.asarray(starts), 1)
                    np.add.at(change, np.asarray(starts) + window, -1)
                    covered = np.cumsum(change)[:total] > 0
                    words = [w for w, gone in zip(words, covered.tolist()) if not gone]
                out.append((doc_id, total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(repeated, "doc_id", "left").mapInPandas(
        strip, f"doc_id {id_type}, n_words long, n_removed long, kept string"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that occur more than once; return what is left as a digest."""
    left = remove_repeated(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
