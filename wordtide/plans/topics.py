"""What the feed talks about: words that set an author or a day apart, and
hashtags that are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.operators.components import connected_components
from wordtide.operators.words import top_k
from wordtide.operators.variants import common_forms
from wordtide.plans.feed import daily_words, feed_arrivals, word_totals, word_totals_by_user
from wordtide.session import work_path


def _highest_scores(scored: DataFrame, k: int, by: str) -> DataFrame:
    """The k best words per group; scores equal to six decimals are ties."""
    return top_k(scored.withColumn("_rounded", F.round("score", 6)), k, by=[by], value="_rounded").drop("_rounded")


def characteristic_words_by_user(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each author's k words with the highest score: uses times the log of how
    rare the word is among authors. Words of a single author are left out."""
    counts = word_totals_by_user(spark, tables_dir)
    authors = counts.groupBy("word").agg(F.count(F.lit(1)).alias("authors")).where("authors > 1")
    everyone = counts.agg(F.count_distinct("user_id")).scalar()
    scored = counts.join(authors, "word").withColumn("score", F.col("n") * F.ln(everyone / F.col("authors")))
    return _highest_scores(scored, k, "user_id").select("user_id", "rank", "word", "n", "score")


def trending_words_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's k words used more than in the seven days before, by the
    log-likelihood ratio of the two rates. Days after a week without words have none.

    A word has one row per day, so the sums over the week before are windows over
    few rows, however frequent the word.
    """
    counts = daily_words(spark, tables_dir).where("word is not null").select("day", "word", F.col("c").alias("n"))
    week = lambda window: window.orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    days = counts.groupBy("day").agg(F.sum("n").alias("today"))
    days = days.withColumn("before", F.sum("today").over(week(Window.partitionBy()))).where("before > 0")
    rows = (counts.withColumn("n_before", F.coalesce(F.sum("n").over(week(Window.partitionBy("word"))), F.lit(0)))
                  .join(days, "day"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")        # products may outgrow a BIGINT
    rows = rows.where(wide("n") * wide("before") > wide("n_before") * wide("today"))
    share = (F.col("n") + F.col("n_before")) / (F.col("today") + F.col("before"))
    part = lambda seen, total: F.when(F.col(seen) > 0, F.col(seen) * F.ln(F.col(seen) / (F.col(total) * share))).otherwise(0.0)
    scored = rows.withColumn("score", 2 * (part("n", "today") + part("n_before", "before")))
    return _highest_scores(scored, k, "day").select("day", "rank", "word", "n", "n_before", "score")


def hashtag_communities(spark: SparkSession, tables_dir: str, least: int = 3, share: float = 0.05) -> DataFrame:
    """Hashtags linked, directly or through others, by being used together.

    Two tags are linked if at least `least` messages have both, and these are at
    least `share` of the messages that have either. Only tags of `least` messages
    are paired, and only within one message.
    """
    tags = F.array_distinct(F.filter(words("text"), lambda w: (F.length(w) >= 2) & F.startswith(w, F.lit("#"))))
    used = feed_arrivals(spark, tables_dir, "text").select("seq", F.explode(tags).alias("tag"))
    path = work_path(spark, "hashtags")
    used.write.parquet(path)
    used = spark.read.schema(used.schema).parquet(path)
    totals = used.groupBy("tag").agg(F.count(F.lit(1)).alias("n_tweets")).where(F.col("n_tweets") >= least)
    common = used.join(totals, "tag").select("seq", "tag", "n_tweets")
    left, right = common.toDF("seq", "a", "n_a"), common.toDF("seq", "b", "n_b")
    both = (left.join(right, "seq").where("a < b")
                .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n")))
    links = both.where((F.col("n") >= least) & (F.col("n") >= share * (F.col("n_a") + F.col("n_b") - F.col("n"))))
    path = work_path(spark, "hashtag-links")
    links.select("a", "b").write.parquet(path)
    links = spark.read.parquet(path)
    roots = connected_components(links)
    names = roots.groupBy("root").agg(F.min("node").alias("community"))
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    return (roots.join(names, "root").join(degree, "node").join(totals.withColumnRenamed("tag", "node"), "node")
                 .select(F.col("node").alias("tag"), "community", "n_tweets", "n_links"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare spellings in the feed's vocabulary, each with the common word it most likely stands for."""
    return common_forms(word_totals(spark, tables_dir))
