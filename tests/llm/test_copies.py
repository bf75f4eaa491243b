"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from riverbank.llm.exact_copies import chunks, exact_duplicates
from riverbank.llm.near_copies import near_duplicates
from riverbank.llm.passages import remove_repeated
from riverbank.llm.text import with_ids, without_ids
from tests.llm.conftest import frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_copies(rows):
    low = {i: ascii_lower(t or "") for i, t, *_ in rows}
    size, last = Counter(low.values()), {}
    for i, t in sorted(low.items()):
        last[t] = i
    return {(i, last[t], size[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in low.items()}


def test_exact_duplicates(docs, rows, no_docs):
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected_copies(rows)
    assert exact_duplicates(no_docs).count() == 0


def test_shared_identifiers_are_noticed(docs, rows):
    few_bits = exact_duplicates(docs, id_bits=6)  # different chunks do collide under some seeds
    assert {tuple(r) for r in few_bits.collect()} == expected_copies(rows)


def test_chunks_join_to_the_text_and_follow_the_content():
    data = random.Random(1).randbytes(200_000)
    cut = chunks(data)
    assert b"".join(cut) == data and chunks(b"") == [b""]
    assert all(len(c) <= 32768 for c in cut) and all(len(c) >= 1024 for c in cut[:-1])
    assert len(set(cut) & set(chunks(b"some more in front" + data))) >= len(cut) - 2


def expected_groups(rows, percent=80, run=5):
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall(ascii_lower(t or ""))
        sets[i] = {tuple(w[k : k + run]) for k in range(max(1, len(w) - run + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates(docs, rows, no_docs):
    expected = expected_groups(rows)
    assert len({c for *_, c in expected}) < len(rows) - 5
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    assert {tuple(r) for r in near_duplicates(docs, block=2).collect()} == expected  # clusters in many tiles
    assert near_duplicates(no_docs).count() == 0


def test_a_chain_of_copies_in_many_blocks(spark):
    rng = random.Random(6)
    page, rows = words(rng, 300).split(), []
    for i in range(90):  # each text differs from the one before by a few words, the ends by all
        page[3 * i : 3 * i + 3] = words(rng, 3).split()
        rows.append((i * 7 % 90, " ".join(page), None, None))
    expected = expected_groups(rows)
    assert {c for *_, c in expected} == {0}
    for block in (8, 1024):
        assert {tuple(r) for r in near_duplicates(frame(spark, rows), block=block).collect()} == expected


def expected_rest(rows, window=35):
    texts = {i: WORD.findall(t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[k : k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    out = set()
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        out.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_remove_repeated(docs, rows, no_docs):
    expected = expected_rest(rows)
    assert sum(1 for *_, n, _ in expected if n) > 10
    assert {tuple(r) for r in remove_repeated(docs).collect()} == expected
    assert {tuple(r) for r in remove_repeated(docs, hot=1).collect()} == expected  # all windows dealt out singly
    assert remove_repeated(no_docs).count() == 0


def test_without_ids_by_broadcast_and_by_shuffle(docs, rows):
    some = docs.where("doc_id % 2 = 0").select("doc_id")
    for most in (0, 1000):
        left = without_ids(docs, some, most=most)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == {i for i, *_ in rows if i % 2}


def test_many_ids_do_not_pass_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "a"), (700_000, "b")], "doc_id long, text string")
    sent = lambda n: "strategy=broadcast" in with_ids(docs, spark.range(n).toDF("doc_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert sent(1000) and not sent(600_000)
