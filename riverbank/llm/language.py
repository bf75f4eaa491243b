"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its most frequent letter trigrams.  The filters are
stored sliced: one word per filter position holds that position's bit for every language,
so a lookup returns the set of all languages that contain a trigram.  The bits are counted
per language over a text, corrected for the filter's false positives, and compared.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.llm.text import id_and_text, map_texts, mix
from riverbank.sources.files import read_table

POSITIONS = 1 << 18
GRAMS = 3000  # trigrams in a language's filter
UNKNOWN = "und"


class Filters(NamedTuple):
    languages: list[str]
    slices: np.ndarray  # (words of 64 languages, positions)
    false_rate: np.ndarray  # chance that a language's filter holds a trigram it was not given


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The trigram around every letter of all texts, and where each text's trigrams end.

    Case is dropped, and anything between letters counts as one blank.
    """
    plain = [" " + t.decode("utf-8", "replace").lower() + " " for t in texts]
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    keep = letter | np.concatenate([[True], letter[:-1]])
    ends = np.cumsum([len(p) for p in plain])
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    at = np.flatnonzero(letter[keep])
    grams = (codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]
    return grams, np.cumsum(letter)[ends - 1]


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams)
    return h % np.uint64(POSITIONS), (h >> np.uint64(32)) % np.uint64(POSITIONS)


def learn_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", grams: int = GRAMS) -> Filters:
    """Count trigrams over all labelled texts and fill each language's filter.

    Rows without a text or a language teach nothing.  The driver receives at most ``grams``
    trigrams per language.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())

    def count(languages: list, texts: list[bytes]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": [], "gram": [], "n": []}
        for language in sorted(set(languages)):
            found, _ = letter_trigrams([t for x, t in zip(languages, texts) if x == language])
            values, n = np.unique(found, return_counts=True)
            out["doc_id"] += [language] * len(values)
            out["gram"] += values.astype(np.int64).tolist()
            out["n"] += n.tolist()
        return out

    counted = map_texts(id_and_text(labelled, lang_col, text_col), "doc_id {id}, gram long, n long", count, 2048)
    counted = counted.groupBy("doc_id", "gram").agg(F.sum("n").alias("n"))
    # First within parts of a language, so that no task sorts all of its trigrams.
    for keys in (["doc_id", F.pmod(F.hash("gram"), F.lit(64))], ["doc_id"]):
        first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "gram"))
        counted = counted.withColumn("place", first).where(F.col("place") <= grams).drop("place")
    rows = counted.collect()
    languages = sorted({r.doc_id for r in rows})
    slices = np.zeros((len(languages) // 64 + 1, POSITIONS), np.uint64)
    false_rate = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = np.array([r.gram for r in rows if r.doc_id == language], np.int64).astype(np.uint64)
        set_places = np.unique(np.concatenate(_places(own)))
        slices[i // 64, set_places] |= np.uint64(1 << i % 64)
        false_rate[i] = (len(set_places) / POSITIONS) ** 2
    return Filters(languages, slices, false_rate)


def identify(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score``.

    ``score`` is the share of the text's trigrams that the language's filter holds.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if nothing was
    learned.  Equal counts go to the first language by name.
    """

    def predict(ids: list, texts: list[bytes]) -> dict[str, list]:
        grams, ends = letter_trigrams(texts)
        totals = np.diff(ends, prepend=0)
        one, two = _places(grams)
        shares = np.zeros((len(filters.languages) + 1, len(texts)))
        for word, row in enumerate(filters.slices):
            masks = row[one] & row[two]
            for i in range(64 * word, min(64 * word + 64, len(filters.languages))):
                hits = np.cumsum((masks >> np.uint64(i % 64)) & np.uint64(1))
                hits = np.diff(np.concatenate([[0], hits])[ends].astype(np.int64), prepend=0)
                wrong = filters.false_rate[i]
                shares[i] = (hits / np.maximum(totals, 1) - wrong) / (1 - wrong)
        best = shares[:-1].argmax(0) if filters.languages else np.zeros(len(texts), int)
        known = (totals > 0) & bool(filters.languages)
        score = np.where(known, shares[best, np.arange(len(texts))].clip(0, 1), 0.0)
        return {
            "doc_id": ids,
            "lang_pred": [filters.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            "score": score.tolist(),
        }

    return map_texts(id_and_text(docs, id_col, text_col), "doc_id {id}, lang_pred string, score double", predict)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from filters learned on four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predicted = identify(docs, learn_filters(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
