"""Property tests of the parsing expressions against plain Python definitions."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbank.functions.text import comma_words, strict_bigint, strict_int


def jvm_comma_split(line: str) -> list[str]:
    """What ``line.split(",")`` returns on the JVM: trailing empty pieces are removed."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_int(text: str, bits: int) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


# Made-up text mixing commas, spaces, digits, signs and a few non-ASCII characters.
texts = st.text(alphabet=st.sampled_from(list(",, a0123456789+-xé́日")), max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_comma_words_split_like_the_jvm(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.words for r in df.select("i", comma_words(F.col("line")).alias("words")).collect()}
    assert all(got[i] == jvm_comma_split(line) for i, line in enumerate(lines))


numbers = st.one_of(
    texts,
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=0, max_value=2**40).map(lambda n: f"+{n:09d}"),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_strict_integers_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select("i", strict_int("v").alias("a"), strict_bigint("v").alias("b")).collect()
    for r in rows:
        assert r.a == python_int(values[r.i], 32)
        assert r.b == python_int(values[r.i], 64)
