"""Conversation repair against all possible edits of small conversations.

All turns in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from riverbank.llm import conversations
from riverbank.llm.conversations import apply_edits, find_repairs, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"


def cheapest(codes: str) -> tuple[int, str]:
    """Tries every order of edits with up to two inserted turns."""
    found = []
    for inserts in range(3):
        for letters in product("DIKR", repeat=len(codes) + inserts):
            if letters.count("I") != inserts:
                continue
            for roles in product("ua", repeat=sum(x in "IR" for x in letters)):
                new, rest, cost, out = iter(roles), iter(codes), 0, ""
                for letter in letters:
                    code = "" if letter == "I" else next(rest)
                    if letter != "D":
                        out += next(new) if letter in "IR" else code.lower()
                        cost += 5 * (code != "" and code in "SUA+") + 99 * (code == "x")
                    cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter]
                if re.fullmatch("(s?(ua)+)?", out):
                    found.append((cost, "".join(letters)))
    return min(found)


def test_best_repair_of_short_conversations():
    rng = random.Random(2)
    cases = ["", "u", "s", "su", "sua", "uaua", "uu", "au", "Sua", "xua", "-a"]
    cases += ["".join(rng.choice("suaua-UAx") for _ in range(rng.randint(2, 4))) for _ in range(60)]
    for codes in cases:
        assert repair(codes) == cheapest(codes), codes


def test_stretches_give_the_same_repair(monkeypatch):
    rng = random.Random(3)
    cases = ["".join(rng.choice("suauauaua-UAx") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    whole = [repair(c) for c in cases]
    for size in (1, 3, 7):
        monkeypatch.setattr(conversations, "AT_ONCE", size)
        assert [repair(c) for c in cases] == whole


def test_a_very_long_conversation():
    cost, edits = repair("ua" * 20_000 + "u")
    assert (cost, len(edits)) == (2, 40_001)


def test_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 5, "user", "One."), (2, None, "user", "Two"), (2, 9, "assistant", None), (2, 9, "assistant", "\t"),
        (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Fine! \n"), (3, 4, None, "What."),
        (None, None, "user", "No id."), (None, 3, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {
        (1, 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        (2, 3, 2, 0, 1, 2, 8, "DDDD", sha("")),
        (3, 1, 0, 1, 0, 2, 4, "KDKD", sha("user:Same.\nassistant:Fine! \n")),
        (4, 0, 0, 0, 0, 0, 0, "", sha("")),
        (None, 0, 0, 0, 0, 0, 0, "KK", sha("user:No id.\nassistant:None.")),
    }
    got = {r.conv_id: tuple(r) for r in repair_report(turns, ids).collect()}
    assert got == {r[0]: r for r in want}
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_repaired_turns_follow_each_other(spark):
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No.", "Well", "", None, "So!", "a.", "b.", "c."]
    rows = [(c, t, rng.choice(roles), rng.choice(texts), "", "") for c in range(60) for t in range(rng.randint(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = find_repairs(turns)
    after = repaired_turns(turns, repairs).toPandas().sort_values(["conv_id", "position"])
    for _, found in after.groupby("conv_id"):
        assert re.fullmatch("s?(ua)+", "".join(r[0] for r in found.role))
    edits = dict(repairs.select("conv_id", "audit").collect())
    assert sum(len(e) - e.count("D") for e in edits.values()) == len(after)


def test_edits_are_applied_in_order():
    assert list(apply_edits("IKDR", [("assistant", "b"), ("user", "c"), ("tool", "d")])) == [
        ("user", ""), ("assistant", "b"), ("user", "d"),
    ]
