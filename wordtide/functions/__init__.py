"""Spark column expressions shared by the operators."""

from wordtide.functions.text import (
    SEPARATORS,
    WORD_PATTERN,
    count_line,
    legacy_words,
    median_text,
    n_tokens,
    n_unique,
    utc_day,
    words,
)

__all__ = [
    "SEPARATORS",
    "WORD_PATTERN",
    "count_line",
    "legacy_words",
    "median_text",
    "n_tokens",
    "n_unique",
    "utc_day",
    "words",
]
