"""Column expressions for splitting message text into words.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII separators of the word rule: space, tab, LF, VT, FF and CR.
# Any other character, including a non-breaking space, belongs to a word.
SEPARATORS = " \t\n\x0b\f\r"

# A word is a maximal run of non-separator characters (Java regex syntax).
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """ARRAY<STRING> of the words of `text`, in order; [] for null or blank text.

    Case, punctuation and non-ASCII characters are kept exactly.
    """
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def legacy_words(text: Column | str) -> Column:
    """The old program's rule: drop the last character, then split at every
    single space, keeping empty pieces. Null text gives null (no pieces);
    empty text gives one empty piece."""
    t = _col(text)
    return F.split(F.left(t, F.greatest(F.length(t) - 1, F.lit(0))), " ", -1)


def n_unique(tokens: Column | str) -> Column:
    """Number of distinct words in a token array, as BIGINT."""
    return F.size(F.array_distinct(_col(tokens))).cast("long")


def n_tokens(tokens: Column | str) -> Column:
    """Number of words in a token array, as BIGINT (0 for an empty or null array)."""
    return F.coalesce(F.size(_col(tokens)), F.lit(0)).cast("long").alias("n_tokens")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def median_text(m: Column | str) -> Column:
    """Text form of a median: a whole number without a fraction ("11"),
    otherwise with one decimal ("12.5")."""
    m = _col(m)
    return (F.when(m == F.floor(m), m.cast("long").cast("string"))
            .otherwise(F.format_string("%.1f", m)))


def count_line(word: Column | str, n: Column | str, layout: str = "plain") -> Column:
    """One published word-count line.

    plain:   word, four spaces, count.
    aligned: word padded with spaces to 27 characters, one space, count;
             longer words are kept whole and get a single space.
    """
    word, n = _col(word), _col(n)
    if layout == "plain":
        return F.concat(word, F.lit("    "), n.cast("string"))
    if layout == "aligned":
        return F.format_string("%-27s %d", word, n)
    raise ValueError(f"unknown layout {layout!r}; use 'plain' or 'aligned'")
