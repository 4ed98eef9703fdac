"""Word statistics: tokens, per-message counts, corpus totals and rankings.

All of these are declarative DataFrame plans. Tokenizing, exploding and
counting run as built-in expressions; a total is a partial hash aggregate on
each task followed by one shuffle keyed by the word, so only per-task partial
counts cross the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import legacy_words, n_unique, words


def tokenize(df: DataFrame, id_col: str = "seq", text: str = "text", legacy: bool = False) -> DataFrame:
    """One row per word occurrence: id, 0-based position `pos` (INT) and `word`.

    Rows without words give no rows. With `legacy=True` the old program's rule
    is used (last character dropped, split on single spaces, empty pieces kept).
    """
    tokens = legacy_words(text) if legacy else words(text)
    return df.select(id_col, F.posexplode(tokens).alias("pos", "word"))


def unique_word_count(df: DataFrame, id_col: str = "seq", text: str = "text",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Per row: `n_tokens` (word occurrences) and `n_unique` (distinct words).

    No shuffle: both come from one tokenization of the row.
    """
    tokens = words(text)
    return (df.select(id_col, *keep, tokens.alias("_tokens"))
              .select(id_col, *keep,
                      F.size("_tokens").cast("long").alias("n_tokens"),
                      n_unique("_tokens").alias("n_unique")))


def with_unique_count(df: DataFrame, text: str = "text", legacy: bool = False) -> DataFrame:
    """`df` plus `n_unique`, the number of distinct words of `text` (0 when none)."""
    tokens = legacy_words(text) if legacy else words(text)
    return df.withColumn("n_unique", F.coalesce(n_unique(tokens), F.lit(0).cast("long")))


def term_frequencies(df: DataFrame, id_col: str = "seq", text: str = "text") -> DataFrame:
    """One row per row id and distinct word in it: `tf`, its occurrences there.

    When `df` is already partitioned by `id_col` (for example after
    `arrivals`), the grouping reuses that partitioning and adds no shuffle.
    """
    return (df.select(id_col, F.explode(words(text)).alias("word"))
              .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("tf")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, even where `use` refers to it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def row_term_frequencies(df: DataFrame, id_col: str = "seq", text: str = "text") -> DataFrame:
    """`term_frequencies` of a table whose ids are unique, without a shuffle.

    Each row's words are sorted, so that equal ones stand together and the distance
    between the starts of two different words is the number of times the first occurs.
    """
    def starts(own: Column) -> Column:
        places = F.when(F.size(own) > 0, F.sequence(F.lit(0), F.size(own) - 1))
        return F.filter(places, lambda at: (at == 0) | (F.get(own, at) != F.get(own, at - 1)))

    def counted(own: Column, first: Column) -> Column:
        return F.transform(first, lambda at, nth: F.struct(
            F.get(own, at).alias("word"), (F.coalesce(F.get(first, nth + 1), F.size(own)) - at).cast("long").alias("tf")))

    each = _bound(F.array_sort(words(text)), lambda own: _bound(starts(own), lambda first: counted(own, first)))
    return df.select(id_col, F.inline(each))


def word_count(df: DataFrame, text: str = "text", by: Sequence[str] = (), legacy: bool = False) -> DataFrame:
    """Total occurrences `n` of each word, optionally within groups `by`.

    Repeats inside a row all count. Null group values form their own group.
    """
    tokens = legacy_words(text) if legacy else words(text)
    return (df.select(*by, F.explode(tokens).alias("word"))
              .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n")))


def document_frequency(df: DataFrame, id_col: str = "seq", text: str = "text", unique_rows: bool = False) -> DataFrame:
    """Per word: `n_tweets`, rows containing it at least once, and `n`, its total.

    With `unique_rows` no two rows share an id, and only per-task counts of words are shuffled.
    """
    frequencies = row_term_frequencies if unique_rows else term_frequencies
    return (frequencies(df, id_col, text)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_tweets"), F.sum("tf").alias("n")))


def sort_vocabulary(counts: DataFrame) -> DataFrame:
    """Word totals with `pos`, the 0-based rank in ascending code-point order.

    Spark's default string ordering compares UTF-8 bytes, which is code-point
    order. Ranks come from a global sort plus per-partition offsets
    (`dense_positions`), so no step gathers the vocabulary in one task.
    """
    from wordtide.operators.ordering import dense_positions

    return dense_positions(counts, order=["word"], pos_col="pos").select("pos", "word", "n")


def top_k(counts: DataFrame, k: int, by: Sequence[str] = (), value: str = "n",
          key: str = "word") -> DataFrame:
    """The first `k` rows by `value` descending, ties by `key` ascending, per group.

    Adds `rank` (INT, 1-based). Without groups the plan is a distributed
    take-ordered; with groups, Spark limits each group on every task before
    the shuffle, so a group's whole vocabulary never meets in one task.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    if not by:
        top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
        w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k))


def community_words(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Hashtags (#...) and mentions (@...) of two or more characters, with totals.

    Words are taken whole, so case and trailing punctuation are kept. The filter
    runs on the token array before exploding, so other words never leave the row.
    """
    tags = F.filter(words(text), lambda w: (F.length(w) >= 2) & (F.left(w, F.lit(1)).isin("#", "@")))
    return (df.select(*by, F.explode(tags).alias("word"))
              .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("kind", F.when(F.left("word", F.lit(1)) == "#", "hashtag").otherwise("mention")))
