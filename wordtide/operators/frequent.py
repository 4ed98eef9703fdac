"""Frequent words with small memory, from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_words(tokens: DataFrame, share: float, slack: float, word: str = "word") -> DataFrame:
    """Words with at least `share` of all occurrences, with counts estimated
    within `slack` * N (N = all occurrences), from one pass over the tokens.

    Every word with count >= share*N is reported, and no word below
    (share - slack)*N. The sketch tracks five words for each 1/slack, so its
    error stays well inside the slack.
    """
    if not 0 < slack < share <= 1:
        raise ValueError("need 0 < slack < share <= 1")
    k = math.ceil(1 / slack)
    summary = tokens.agg(F.count(word).alias("total"), F.expr(f"approx_top_k({word}, {k}, {5 * k})").alias("top"))
    return (summary.select("total", F.explode("top").alias("found"))
                   .where(F.col("found.count") >= F.lit(share - slack / 2) * F.col("total"))
                   .select(F.col("found.item").alias("word"), F.col("found.count").alias("n_est")))
