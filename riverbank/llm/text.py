"""Text helpers shared by the operators: Arrow batches in, word positions and hashes out.

Words are maximal runs of bytes other than space and the ASCII control blanks 0x09-0x0D.
All of these are single bytes in UTF-8, so words can be cut without decoding the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of the splitmix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant modulo 2^64."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _ODD)]), dtype=np.uint64)
    return _powers[:n]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order."""
    codes = np.frombuffer(text, np.uint8)
    solid = ~_BLANK[codes]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[codes[solid]] * powers(int(lengths.max()))[place], first))


def span_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j, p in enumerate(powers(n)):
        total += hashes[j : j + count] * p
    return mix(total)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just ``doc_id`` and ``text`` (null becomes empty), whatever else the table holds."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def map_texts(
    docs: DataFrame, schema: str, rows: Callable[[list, list[bytes]], dict[str, list]], at_once: int = 512
) -> DataFrame:
    """Apply ``rows(doc_ids, utf8_texts) -> columns`` to Arrow batches of ``doc_id, text``.

    ``schema`` is a DDL string in which ``{id}`` stands for the type of the id column.
    ``rows`` gets at most ``at_once`` texts, which bounds the memory that long ones take.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ddl = schema.replace("{id}", docs.schema["doc_id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                columns = rows(part.column("doc_id").to_pylist(), texts)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", most: int = 2_000_000) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped`` (one column, ``doc_id``).

    Up to ``most`` ids are broadcast, so texts stay where they are; more take a shuffled join.
    """
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id"))
    if dropped.limit(most + 1).count() <= most:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def with_ids(docs: DataFrame, wanted: DataFrame, most: int = 500_000) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, joined with its columns.

    Up to ``most`` rows are broadcast, so that only the wanted texts move later on; more take
    a shuffled join, as the driver holds all that is broadcast, at about 150 bytes a row.
    """
    if wanted.limit(most + 1).count() <= most:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "doc_id")
