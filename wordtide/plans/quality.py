"""Feed hygiene jobs: first deliveries, validation with quarantine, and
daily conformance counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import utc_day
from wordtide.operators import medians, quality, words as wordops
from wordtide.session import work_path
from wordtide.sources.tables import read_arrivals, read_table

TWEET_COLUMNS = ["seq", "tweet_id", "user_id", "created_at", "received_at", "lang", "text"]


def dedupe_tweets(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per tweet_id: its first arrival's columns and how many times it
    was delivered. Writes the deduplicated table and returns it read back."""
    tweets = read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS)
    firsts = quality.first_deliveries(tweets, count_col="deliveries")
    path = out_path or work_path(spark, "tweets-deduped")
    firsts.select(*TWEET_COLUMNS, "deliveries").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _first_arrivals(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_arrivals(spark, tables_dir, "seq", "tweet_id", *cols, once_per="tweet_id")


def word_count_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals counting each message id once (its first delivery)."""
    return wordops.word_count(_first_arrivals(spark, tables_dir, "text"))


def running_median_unique_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running median of distinct words per message over first deliveries only."""
    # Distinct words per message are counted before the first deliveries are
    # picked, so only narrow rows are shuffled.
    rows = wordops.with_unique_count(read_table(spark, tables_dir, "tweets").select("seq", "tweet_id", "text"))
    firsts = quality.first_deliveries(rows.drop("text"))
    return medians.running_median(firsts, "n_unique", "seq").select("seq", "tweet_id", "n_unique", "median")


def validate_tweets(spark: SparkSession, tables_dir: str, clean_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Check every arrival against the feed's text rules.

    Valid arrivals are written to a clean table, failing ones with their
    reasons to a quarantine table; each arrival lands in exactly one. Returns
    one row per failing arrival and reason: seq, tweet_id, reason.
    """
    feed = read_arrivals(spark, tables_dir, *TWEET_COLUMNS)
    checked = quality.with_reasons(feed).persist()
    clean = clean_path or work_path(spark, "tweets-clean")
    quarantine = quarantine_path or work_path(spark, "tweets-quarantine")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine)
    checked.unpersist()
    return (spark.read.parquet(quarantine)
                 .select("seq", "tweet_id", F.explode("reasons").alias("reason")))


def conformance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and outcome (a reason, or ok): arrivals. An arrival with
    several reasons counts under each."""
    feed = read_arrivals(spark, tables_dir, *TWEET_COLUMNS)
    checked = quality.with_reasons(feed).withColumn("day", utc_day("received_at"))
    outcomes = F.when(F.size("reasons") == 0, F.array(F.lit("ok"))).otherwise(F.col("reasons"))
    return (checked.select("day", F.explode(outcomes).alias("reason"))
                   .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n")))
