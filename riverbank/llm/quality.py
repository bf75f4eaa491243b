"""Quality classifier from weak labels.

A few heuristic labellers each vote a text good or junk, or abstain.  How often every
combination of votes occurs is counted over all documents; expectation-maximisation finds
from these counts how accurate each labeller is on good texts and on junk, without any given
labels, and so how likely each combination is to be good.  Those posterior labels train a linear scorer on
hashed word shapes, which also judges the texts on which labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts, word_hashes
from riverbank.sources.files import read_table

JUNK, GOOD, NO_VOTE = 0, 1, 2
FEATURES = 512
FEW = 4  # a text of so many words says half as much about itself as a long one
TRAINING_ROWS = 12_000  # posterior labels that train the scorer, at most
INF = float("inf")
# A labeller votes good if its measure lies between the two middle bounds, junk if it lies
# outside the two outer ones, and else abstains.  They look at different things, so that
# most errors of one are corrected by others; symbols and capitals only know junk.
LABELLERS: dict[str, tuple[float, float, float, float]] = {
    "odd_words": (-INF, 0, 0.1, 0.4),  # share of words of unusual shape
    "letters": (0.7, 0.77, 0.9, INF),  # share of characters that are letters
    "sentences": (-INF, 0, 25, 35),  # words for each one that ends a sentence
    "variety": (0.5, 0.6, 1, INF),  # share of words that are different
    "fresh": (-INF, 0, 0.05, 0.2),  # share of words equal to the word before
    "symbols": (-INF, INF, -INF, 0.05),  # share of characters that are neither letters, digits, blanks nor punctuation
    "capitals": (-INF, INF, -INF, 0.5),  # share of ASCII letters that are capitals
}

# Byte classes: a lower case or not ASCII, A capital, 0 digit; others stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SYMBOL = np.isin(_SHAPE, np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
_ENDS = ("", ",", ".", ";", ":", "!", "?")
_PROSE = word_hashes(" ".join(w + e for w in ("a", "Aa", "0", "a-a", "a'a") for e in _ENDS).encode())
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
_BLANK = np.isin(_SHAPE, np.frombuffer(b" \t\n\v\f\r", np.uint8))


def shape_words(text: bytes) -> np.ndarray:
    """A hash of every word's shape: its byte classes, runs of one class counting once."""
    shape = _SHAPE[np.frombuffer(text, np.uint8)]
    return word_hashes(shape[np.diff(shape, prepend=255) != 0].tobytes())


def measures(text: bytes) -> list[float]:
    """The labellers' measures, in order; all zero for a text without words."""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(LABELLERS)
    codes = np.frombuffer(text, np.uint8)
    counts = np.bincount(_SHAPE[codes], minlength=128)
    letters = counts[ord("a")] + counts[ord("A")]
    spaced = np.frombuffer(text + b" ", np.uint8)
    stops = np.count_nonzero(_STOP[spaced[:-1]] & _BLANK[spaced[1:]])
    return [
        1 - np.isin(shape_words(text), _PROSE).mean(), letters / len(codes), len(words) / max(1, stops), len(np.unique(words)) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words), _SYMBOL[codes].mean(), counts[ord("A")] / max(1, letters),
    ]


def vote(text: bytes) -> int:
    """All labellers' votes as one number, base 3; a text without words gets junk from all."""
    if not text.strip():
        return 0
    out = 0
    for value, (low, least, most, high) in zip(measures(text), LABELLERS.values()):
        out = 3 * out + (GOOD if least <= value <= most else JUNK if value < low or value >= high else NO_VOTE)
    return out


def posteriors(counts: dict[int, int], labellers: int = len(LABELLERS), rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance of being good for every combination of votes, and how the labellers vote.

    Expectation-maximisation alternates between how likely each combination is to be good,
    given how often each labeller votes junk, good or not at all on good texts and on junk,
    and those rates, given the chances.  The rates are the second result, by class (junk,
    good), labeller and vote.  The majority of the votes is where it starts.
    """
    votes = np.array([[code // 3 ** (labellers - 1 - j) % 3 for j in range(labellers)] for code in range(3**labellers)])
    weight = np.array([counts.get(code, 0) for code in range(3**labellers)], float)
    cast = np.stack([votes == v for v in (JUNK, GOOD, NO_VOTE)], -1).astype(float)
    lead = cast[..., GOOD].sum(1) - cast[..., JUNK].sum(1)
    good = 1 / (1 + np.exp(-2.0 * lead))
    for _ in range(rounds):
        mass = np.stack([weight * (1 - good), weight * good])
        rates = np.einsum("yc,cjv->yjv", mass, cast) + 1
        rates /= rates.sum(2, keepdims=True)
        share = mass.sum(1) + 1
        odds = np.log(share[GOOD] / share[JUNK]) + np.einsum("cjv,jv->c", cast, np.log(rates[GOOD] / rates[JUNK]))
        good = 1 / (1 + np.exp(-odds.clip(-500, 500)))
    return good, rates


def features(text: bytes) -> np.ndarray:
    """Shares of hashed word shapes, the share of words equal to the one before, and a constant."""
    out = np.zeros(FEATURES, np.float32)
    shapes = shape_words(text)
    if len(shapes):
        out[: FEATURES - 2] = np.bincount((shapes % np.uint64(FEATURES - 2)).astype(np.int64), minlength=FEATURES - 2) / (len(shapes) + FEW)
        words = word_hashes(text)
        out[-2] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    out[-1] = 1
    return out


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels; both classes weigh the same."""
    share = good.mean().clip(0.01, 0.99) if len(good) else 0.5
    balance = good / share + (1 - good) / (1 - share)
    scale = np.sqrt(np.square(x, dtype=float).mean(0)) + 0.01 if len(x) else np.ones(FEATURES)
    x = x / scale
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        error = balance * (1 / (1 + np.exp(-(x @ weights).clip(-30, 30))) - good)
        speed = 0.9 * speed - 0.05 * (x.T @ error / max(1, len(x)) + 1e-4 * weights)
        weights = weights + speed
    return weights / scale


def learn_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the scorer: votes are counted over all documents, about ``rows`` of them train it."""
    texts = id_and_text(docs, id_col, text_col)
    voted = map_texts(texts, "votes int", lambda ids, data: {"votes": [vote(t) for t in data]})
    counts = dict(voted.groupBy("votes").count().collect())  # one row for each combination
    good, _ = posteriors(counts)
    every = max(1, -(-sum(counts.values()) // rows))
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
    # Features travel as bytes: as numbers of their own they would take eight times the memory here.
    seen = map_texts(
        sample,
        "votes int, features binary",
        lambda ids, data: {"votes": [vote(t) for t in data], "features": [features(t).tobytes() for t in data]},
    ).collect()
    votes, x = np.array([row.votes for row in seen], int), np.empty((len(seen), FEATURES), np.float32)
    for at, row in enumerate(seen):
        x[at] = np.frombuffer(row.features, np.float32)
    del seen
    return fit_scorer(x, good[votes])


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Chance that ``text`` is good, from 0 to 1; 0 for a null text or one without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            data = [(t or "").encode("utf-8", "replace") for t in batch]
            raw = np.array([features(t) @ weights if t.strip() else -np.inf for t in data])
            yield pd.Series(1 / (1 + np.exp(-raw.clip(-700, 700))) * (raw > -np.inf))

    return score(text)


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""
    return docs.where(quality_score(docs[text_col], learn_quality(docs, id_col, text_col)) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document and say whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality_score(docs["text"], learn_quality(docs)).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
