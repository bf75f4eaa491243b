"""Token counts under a unigram vocabulary, with shared prefixes scored once.

The best segmentation of a word is found by a forward pass over its characters.  Distinct
words are visited in the order of a trie: the stack holds the forward scores along the path
from the root, so a prefix that many words share is scored once, and the count at a word's
last node is kept for all its occurrences.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from riverbank.llm.text import id_and_text, map_texts
from riverbank.sources.files import read_table

VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # stands for the blank before a word
REMEMBERED = 500_000  # words per task


def unigram_scores(model_path: str) -> dict[str, float]:
    """Log-probability of every piece of a vocabulary file that lists pieces by frequency.

    A file of merge ranks has no probabilities; they are taken to fall as one over the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(pieces)}


def count_words(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each distinct word; equal scores take fewer tokens.

    A character in no piece costs as many tokens as it has UTF-8 bytes.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    path, best = "", [(0.0, 0)]  # best[i]: score and minus the tokens of the first i characters
    for word in sorted(words):
        same, most = 0, min(len(path), len(word))
        while same < most and path[same] == word[same]:
            same += 1
        del best[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top = (best[end - 1][0] + unknown * size, best[end - 1][1] - size)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    before = best[start]
                    top = max(top, (before[0] + score, before[1] - 1))
            best.append(top)
        path = word
        counts[word] = -best[-1][1]
    return counts


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text: ``doc_id, n_words, n_tokens``.

    Words are what lies between ASCII blanks, each with the blank before it.  A null or
    empty text has none.  The vocabulary is read once and travels with the job.
    """
    scores = unigram_scores(model_path)
    known: dict[bytes, int] = {}

    def count(ids: list, texts: list[bytes]) -> dict[str, list]:
        words = [t.split() for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        fresh = {START + w.decode("utf-8", "replace"): w for w in set().union(*words).difference(known)}
        known.update((fresh[w], n) for w, n in count_words(list(fresh), scores).items())
        return {"doc_id": ids, "n_words": [len(w) for w in words], "n_tokens": [sum(map(known.__getitem__, w)) for w in words]}

    return map_texts(id_and_text(docs, id_col, text_col), "doc_id {id}, n_words long, n_tokens long", count)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
