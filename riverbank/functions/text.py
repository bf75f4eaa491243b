"""Text-to-value column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
Casts use ``try_cast`` because ANSI mode turns a failed cast into a job failure, and the
inputs are untrusted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII decimal digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# A run of ASCII decimal digits.
DIGITS = r"^[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """A signed base-10 integer that fits in 32 bits, else null (no spaces, no hex)."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def strict_bigint(c: str | Column) -> Column:
    """A signed base-10 integer that fits in 64 bits, else null ('007' is 7)."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def unsigned_bigint(c: str | Column) -> Column:
    """A non-negative base-10 counter that fits in 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def regex_tokens(c: str | Column, separator: str) -> Column:
    """Split on a separator pattern keeping every piece, so a leading separator gives ''."""
    return F.split(_col(c), separator, -1)


def space_tokens(c: str | Column) -> Column:
    """Split on runs of spaces, ignoring leading and trailing ones (kernel dump layout)."""
    return F.split(F.trim(_col(c)), " +", -1)


def first_token_split(c: str | Column, delimiter: str) -> tuple[Column, Column]:
    """Cut a string at the first ``delimiter``: (part before, part after or '' if absent)."""
    c = _col(c)
    pos = F.instr(c, delimiter)
    head = F.when(pos > 0, F.substring_index(c, delimiter, 1)).otherwise(c)
    tail = F.when(pos > 0, c.substr(pos + 1, F.length(c))).otherwise(F.lit(""))
    return head, tail


def comma_words(c: str | Column) -> Column:
    """Split a word list at commas the way a JVM ``String.split(",")`` does.

    Empty pieces are kept except trailing ones: ``a,,b`` gives ``[a, '', b]``, ``a,b,``
    gives ``[a, b]``, ``,,`` gives ``[]`` and an empty line gives ``['']``.
    """
    c = _col(c)
    return F.when(c.rlike("^,+$"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, ",+$", ""), ",", -1)
    )
