"""Repairs the structure of conversations at the least cost.

A conversation should be an optional system turn, then user and assistant in turn, ending
with the assistant; no turn may be blank or said before.  Repair is a deduction: an item says
how many turns are read and which role came last, and each edit derives another item at a
cost.  An agenda pops the lightest item first (Knuth's generalisation of the shortest path),
ordered by cost and then by the edits' letters, so the first time that the goal is popped its
repair is the best.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a turn that breaks off and is not deleted
AT_ONCE = 256  # turns derived by one agenda
# The role that came last: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
GOALS = (START, ASSISTANT)
LEGAL = {"su", "ua", "au"}
# A turn's code is its role's initial, or - for another role; a capital or + if it breaks off; x if it must go.
MUST_GO = "x"
BREAKS_OFF = str.maketrans("sua-", "SUA+")


def _next(last: int) -> tuple[str, int]:
    """The role that follows ``last``, by its initial, and the item it leads to."""
    return ("a", ASSISTANT) if last == USER else ("u", USER)


def _edits(code: str, last: int) -> Iterator[tuple[str, int, int]]:
    """Every edit of a turn after ``last``: its letter, its cost and the role that then came last."""
    yield DELETE, COST[DELETE], last
    if code != MUST_GO:
        broken = TRUNCATED_COST if code in "SUA+" else 0
        wanted, then = _next(last)
        if code in "sS" and last == START:
            yield KEEP, COST[KEEP] + broken, SYSTEM
        if code.lower() == wanted:
            yield KEEP, COST[KEEP] + broken, then
        else:
            yield REROLE, COST[REROLE] + broken, then


def derive(codes: str, first: int, goals: tuple[int, ...] = ()) -> dict[int, tuple[int, str]]:
    """The lightest ``(cost, edits)`` by which reading ``codes`` leads from ``first`` to each role.

    With ``goals``, stops at the first of them that is popped.
    """
    agenda, done, ends = [(0, "", 0, first)], set(), {}
    while agenda:
        cost, edits, read, last = heappop(agenda)
        if (read, last) in done:
            continue
        done.add((read, last))
        if read == len(codes):
            ends[last] = (cost, edits)
            if last in goals:
                break
        else:
            for letter, more, then in _edits(codes[read], last):
                heappush(agenda, (cost + more, edits + letter, read + 1, then))
        heappush(agenda, (cost + COST[INSERT], edits + INSERT, read, _next(last)[1]))
    return ends


def repair(codes: str) -> tuple[int, str]:
    """Cost and edits of the best repair; of equally cheap ones the first in ASCII order.

    Long conversations are derived in stretches, whose results are single steps of the whole.
    """
    best = {START: (0, "")}
    for at in range(0, max(1, len(codes)), AT_ONCE):
        part, is_last = codes[at : at + AT_ONCE], at + AT_ONCE >= len(codes)
        if is_last and len(best) == 1:
            ends = derive(part, START, GOALS)
            return min(ends[g] for g in GOALS if g in ends)
        found: dict[int, tuple[int, str]] = {}
        for first, (cost, edits) in best.items():
            for last, (more, then) in derive(part, first).items():
                found[last] = min(found.get(last, (cost + more, edits + then)), (cost + more, edits + then))
        best = found
    return min(best[g] for g in GOALS if g in best)


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired ``(role, text)`` turns; reads ``turns`` one at a time."""
    names, last, letters = {"a": "assistant", "u": "user"}, START, iter(edits)
    turns = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter == KEEP and role[:1] == "s":
            last = SYSTEM
        else:
            initial, last = _next(last)
            role = role if letter == KEEP else names[initial]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _per_conversation(df: DataFrame, order: list, work, schema: str) -> DataFrame:
    """``work(conv_id, rows) -> rows`` over each conversation's rows, streamed in order."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda r: r[0])
        return _batches((out for conv_id, rows in groups for out in work(conv_id, rows)), arrow)

    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


ORDER = ["turn", "role", "text"]  # Spark puts nulls first


def _turns(turns: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c)
    return turns.select(turns["conv_id"], turns["turn"].cast("long").alias("turn"), text("role"), text("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and best repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: turn numbers
    missing between the first and the last; turns by their first fault; neighbouring turns
    whose roles may not follow each other; and the repair, a letter per edit (K keep, R give
    the other role, D delete, I insert an empty turn).  Turns are taken by number, those
    without one first, then by role and text.  A null role or text reads as one space; rows
    without a ``conv_id`` are one conversation.  Only a few bytes per turn are held at once.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    solid = r"[^\x20\x09-\x0D]"
    rows = _turns(turns).withColumns(
        {"blank": ~F.col("text").rlike(solid), "whole": F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")}
    )

    def work(conv_id, found: Iterator[tuple]) -> Iterator[tuple]:
        seen, codes, initials, numbers = set(), [], [], [0, None, None]
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, turn, role, text, blank, whole in found:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
            said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
            fault = "blank" if blank else "duplicate" if said in seen else None if whole else "truncated"
            if fault:
                faults[fault] += 1
            seen.add(said)
            initials.append(initial)
            codes.append(MUST_GO if fault in ("blank", "duplicate") else initial.translate(BREAKS_OFF) if fault else initial)
            if turn is not None and turn != numbers[2]:
                numbers = [numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn]
        count, low, high = numbers
        gaps = high - low + 1 - count if count else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        yield conv_id, gaps, *faults.values(), illegal, *repair("".join(codes))

    schema = f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _per_conversation(rows, ORDER, work, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id, position, role, text``.

    Each conversation's edits travel once, in front of its turns.  Rows come out with the
    conversations whole and in order.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    front = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = front.withColumn("place", F.lit(0)).union(_turns(turns).withColumn("place", F.lit(1)))

    def work(conv_id, found: Iterator[tuple]) -> Iterator[tuple]:
        edits = next(found)[3]
        for position, (role, text) in enumerate(apply_edits(edits, ((r[2], r[3]) for r in found))):
            yield conv_id, position, role, text

    return _per_conversation(rows, ["place", *ORDER], work, f"conv_id {id_type}, position long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`find_repairs` for every id in ``conversations`` (``conv_id``), with a digest of the repaired turns.

    ``repaired_sha256`` is of the repaired ``role:text`` turns, joined by line feeds.
    Conversations without turns have no faults, no edits and the digest of nothing.
    """
    repairs = find_repairs(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, digest string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, found in groupby(_rows(batches), key=lambda r: r[0]):
                total = hashlib.sha256()
                for _, position, role, text in found:
                    total.update(("\n" * (position > 0) + f"{role}:{text}").encode("utf-8", "replace"))
                yield conv_id, total.hexdigest()

        return _batches(rows(), arrow)

    digests = repaired_turns(turns, repairs).mapInArrow(digest, schema)
    ids = conversations.select(conversations["conv_id"].alias("id")).distinct()
    found = ids.join(repairs, F.col("id").eqNullSafe(repairs["conv_id"]), "left").drop("conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
