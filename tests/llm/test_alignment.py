"""Token alignment against whole-text tokenisation and pairwise overlaps."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riverbank.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, align_tokens, cut_groups, score_links
from riverbank.sources.files import read_table
from tests.llm.conftest import frame

ODD = [
    "a  b", " a", "a ", "  ", "\n", "a\n b", "a\n  b", "a \n b\t c", "x<|endoftext|>y <|endoftext|>", "it's  we'll 's",
    "▁a", "a▁b", "ﬁn ½", "é ́x", " a   b c", "日本語 \U0001f600", "\x00 \x01", "a　 b",
    "  x = 1;\r\n\r\n    y  =  2;", "<0x41> <unk> </s>", None, "",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_VOCABULARY, PIECE_MODEL))


def expected(texts: dict, paths: tuple[str, str]) -> set[tuple]:
    """Encodes whole texts and compares the byte ranges of all tokens."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    out, links = {}, {}
    for key, text in texts.items():
        text = text or ""
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        links[key], out[key] = [], (0, 0, 0, "")
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ends = [[sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b)]
            cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
            inside = lambda ids, e, lo, hi: ",".join(str(i) for i, x in zip(ids, e) if lo < x <= hi)
            groups = [f"{inside(ids_a, ends[0], lo, hi)}|{inside(ids_b, ends[1], lo, hi)}" for lo, hi in zip(cuts, cuts[1:])]
            out[key] = (len(ids_a), len(ids_b), len(groups), ";".join(groups))
            spans = [[(e - len(t), e) for e, t in zip(es, ts)] for es, ts in zip(ends, (bytes_a, bytes_b))]
            links[key] = [(i, j) for i, (p, q) in zip(ids_a, spans[0]) for j, (r, s) in zip(ids_b, spans[1]) if p < s and r < q]
    counts = Counter(x for found in links.values() for x in found)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return {
        (k, *out[k], len(f), sum(counts[x] == most[x[1]] for x in f), sum(counts[x] for x in f)) for k, f in links.items()
    }


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]


def test_alignment_of_odd_texts(spark, rows, no_docs, paths):
    texts = {i: t[:3000] if t else t for i, t, *_ in rows} | {1000 + i: t for i, t in enumerate(ODD)}
    aligned = align_tokens(frame(spark, [(i, t, None, None) for i, t in texts.items()]), *paths)
    want = expected(texts, paths)
    assert sum(1 for r in want if r[5]) > 50
    for common in (1, 300, 500_000):
        assert {tuple(r) for r in score_links(spark, aligned, common).select(COLUMNS).collect()} == want
    assert score_links(spark, align_tokens(no_docs, *paths)).count() == 0


def test_alignment_of_documents(spark, sf0001, paths):
    docs = read_table(spark, sf0001, "documents").where("length(text) < 3000")
    texts = dict(docs.select("doc_id", "text").collect())
    aligned = align_tokens(docs.union(docs.where("doc_id = -1")), *paths)
    assert {tuple(r) for r in score_links(spark, aligned).select(COLUMNS).collect()} == expected(texts, paths)


def test_repeated_rows_each_have_a_row(spark, paths):
    twice = frame(spark, [(1, "to be or", None, None), (1, "to be or", None, None), (2, None, None, None)])
    got = [tuple(r) for r in score_links(spark, align_tokens(twice, *paths)).select("doc_id", "n_links", "count_sum").collect()]
    assert sorted(got) == [(1, 3, 6), (1, 3, 6), (2, 0, 0)]


def test_groups_are_cut_where_both_lists_end():
    ends, groups, links, linked = cut_groups([1, 2, 3], [2, 1, 2], [7, 8, 9], [1, 2, 2])
    assert (ends, linked) == ([3, 5], [3, 4])
    assert groups == ["1,2|7,8", "3|9"]
    assert [divmod(x, 1 << 32) for x in links] == [(1, 7), (1, 8), (2, 8), (3, 9)]
