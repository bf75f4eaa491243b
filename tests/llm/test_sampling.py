"""Source mixing and sequence packing, and the whole pipeline."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from riverbank.llm.mixing import mix_sources, settle
from riverbank.llm.packing import VOCABULARY, pack_documents
from tests.llm.conftest import frame


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(4)
    sizes, chances = rng.integers(1, 500, 300).astype(float), rng.random(300)
    done = np.array(settle(sizes.tolist(), chances.tolist(), rng))
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert abs(done.sum() - chances.sum()) < 1e-6 and abs((sizes * done).sum() - (sizes * chances).sum()) < 1e-3


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in target]
        level = left / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        if not over:
            return target | {s: level * weight[s] for s in rest}


def check_mix(docs, rows, **how):
    got = mix_sources(docs, **how).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    target, taken = expected_targets(sizes), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.repeats <= 2
        taken[r.source] += r.size * r.repeats
    largest = max((r.size for r in got), default=0)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5), **how).collect()), key=str)


def test_mix(docs, rows, no_docs, spark):
    check_mix(docs, rows)
    check_mix(docs, rows, block=8)  # several levels
    check_mix(no_docs, [])
    check_mix(frame(spark, [(1, None, None, None), (2, " ", None, "a")]), [(1, None, None, None), (2, " ", None, "a")])


def test_packing_is_a_round_trip(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    got = pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cut = [ids[k : k + 2048] for k in range(0, len(ids), 2048)]
        assert sorted(pieces[i]) == [(k, 2048 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 2048 + 1
    assert pack_documents(no_docs, path).count() == 0


def test_pipeline_stages_keep_the_columns(spark, rows, scratch):
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    before = {r[0] for r in rows}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        result = spark.read.parquet(f"{scratch}/{number}")
        ids = {r.doc_id for r in result.select("doc_id").distinct().collect()}
        assert ids and ids <= before
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        docs, before = result, ids
