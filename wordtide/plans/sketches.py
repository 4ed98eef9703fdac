"""Small-summary statistics over the feed: distinct words, frequent words,
quantiles of distinct words per message, and the P-square running estimate.

Distinct counts use HyperLogLog++ sketches, quantiles use Greenwald-Khanna
style summaries (`percentile_approx`), frequent words a frequent-items sketch;
all are merged from per-task partial states, so memory per group stays small
whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import utc_day, words
from wordtide.operators import p2
from wordtide.operators.frequent import frequent_words
from wordtide.plans.feed import _unique_counts, feed_arrivals
from wordtide.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error at the cost of a 16 KB register array.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words over all rows (repeats change nothing)."""
    tweets = read_table(spark, tables_dir, "tweets").select("text")
    return (tweets.select(F.explode(words("text")).alias("word"))
                  .agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("n_words_est")))


def approx_distinct_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per UTC day of arrival."""
    tweets = read_table(spark, tables_dir, "tweets").select("text", "received_at")
    return (tweets.select(utc_day("received_at").alias("day"), F.explode_outer(words("text")).alias("word"))
                  .groupBy("day")
                  .agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("n_words_est")))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001,
                       slack: float = 0.0005) -> DataFrame:
    """Words making up at least `share` of all word occurrences over arrivals,
    with estimated counts within `slack` of all occurrences."""
    feed = feed_arrivals(spark, tables_dir, "text")
    return frequent_words(feed.select(F.explode(words("text")).alias("word")), share, slack)


def approx_unique_word_quantiles(spark: SparkSession, tables_dir: str,
                                 probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per language tag and probability p: a value of distinct words per message
    whose rank is within 1% of p*N."""
    feed = _unique_counts(spark, tables_dir, "lang")
    q = feed.groupBy("lang").agg(
        F.percentile_approx("n_unique", list(probs), QUANTILE_ACCURACY).alias("_q"))
    return q.select("lang", F.posexplode("_q").alias("_i", "n_unique")) \
        .select("lang", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
                F.col("n_unique").cast("long").alias("n_unique"))


def approx_running_median_unique_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P-square running estimate of distinct words per message, per language tag."""
    feed = _unique_counts(spark, tables_dir, "lang")
    return p2.approx_running_median(feed, "n_unique", "seq", by=["lang"]) \
        .select("lang", "seq", "n_unique", "approx_median")


def running_median_error_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language tag: error of the P-square estimate against the exact running median."""
    feed = _unique_counts(spark, tables_dir, "lang")
    return p2.running_median_error(feed, "n_unique", "seq", ["lang"]) \
        .select("lang", "n", "mean_abs_error", "max_abs_error", "final_abs_error")
