"""Feed hygiene: first deliveries and the feed's stated text rules.

The feed promises lowercase ASCII messages of at most 140 characters; the
checks below say which promise each arrival breaks, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words

# Validation reasons, in the order they are tested.
REASONS = ("null_text", "blank_text", "upper_case", "non_ascii", "control_char", "too_long", "redelivery")

MAX_CHARS = 140  # the feed's stated limit, counted in code points


def first_deliveries(df: DataFrame, id_col: str = "tweet_id", order: str = "seq",
                     count_col: str | None = None) -> DataFrame:
    """One row per `id_col`: the row with the smallest `order`, columns unchanged.

    With `count_col`, adds the number of distinct `order` values of the id
    (deliveries). One aggregation keyed by the id: partial aggregation runs on
    every task before the shuffle, so a much-repeated id costs no more than others.
    """
    cols = [c for c in df.columns]
    aggs = [F.min_by(F.struct(*cols), F.col(order)).alias("_first")]
    if count_col:
        aggs.append(F.count_distinct(order).alias(count_col))
    out = df.groupBy(id_col).agg(*aggs).select("_first.*", *([count_col] if count_col else []))
    return out


def with_reasons(df: DataFrame, text: str = "text", id_col: str = "tweet_id", order: str = "seq",
                 redelivery: Column | None = None) -> DataFrame:
    """`df` plus `reasons`, the array of rules the row breaks (empty when valid).

    `redelivery` defaults to "a smaller `order` has the same id": the smallest
    `order` of each id that has several is joined back on the id, a table short
    enough to broadcast unless much was delivered again. A stream passes its own flag.
    """
    if redelivery is None:
        first = (df.groupBy(id_col).agg(F.min(order).alias("_first_seq"), F.max(order).alias("_last_seq"))
                 .where("_first_seq < _last_seq").drop("_last_seq"))
        df = df.join(first, id_col, "left")
        redelivery = F.col("_first_seq") < F.col(order)
    t = F.col(text)
    checks = [
        ("null_text", t.isNull()),
        ("blank_text", t.isNotNull() & (F.size(words(t)) == 0)),
        ("upper_case", F.coalesce(t.rlike("[A-Z]"), F.lit(False))),
        ("non_ascii", F.coalesce(t.rlike("[^\\x00-\\x7F]"), F.lit(False))),
        ("control_char", F.coalesce(t.rlike("[\\x00-\\x1F\\x7F]"), F.lit(False))),
        ("too_long", F.coalesce(F.char_length(t) > MAX_CHARS, F.lit(False))),
        ("redelivery", F.coalesce(redelivery, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda r: r.isNotNull())
    out = df.withColumn("reasons", reasons)
    return out.drop("_first_seq") if "_first_seq" in out.columns else out
