"""Column expressions shared by the readers and operators."""

from riverbank.functions.text import (
    comma_words,
    first_token_split,
    regex_tokens,
    space_tokens,
    strict_bigint,
    strict_int,
    unsigned_bigint,
)

__all__ = [
    "comma_words",
    "first_token_split",
    "regex_tokens",
    "space_tokens",
    "strict_bigint",
    "strict_int",
    "unsigned_bigint",
]
