"""Jobs over the message feed table `tweets`.

Every job takes the session and the folder that holds the tables. A feed
arrival is a distinct `seq`: a reloaded batch repeats whole rows, which count
once, while a redelivery has its own `seq` and counts again.

Each job reads only the columns it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import count_line, n_unique, utc_day, words
from wordtide.operators import medians, words as wordops
from wordtide.operators.ordering import dense_positions
from wordtide.operators.rolling_medians import rolling_median
from wordtide.session import work_path
from wordtide.sources.tables import arrivals, read_arrivals, read_table
from wordtide.sources.text_files import read_ordered_lines, write_lines


def feed_arrivals(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct arrivals of the feed, with `seq` and the given columns."""
    return read_arrivals(spark, tables_dir, "seq", *[c for c in cols if c != "seq"])


def _unique_counts(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Arrivals with `n_unique`, the distinct words of each message.

    Copies of an arrival agree in every column, so they agree in `n_unique`
    too: it is computed in the scan's stage and only the narrow rows (seq,
    the given columns, n_unique) are shuffled to remove copies, never the text.
    """
    wanted = ["seq"] + [c for c in cols if c != "seq"]
    rows = read_table(spark, tables_dir, "tweets").select(
        *wanted, F.coalesce(n_unique(words("text")), F.lit(0).cast("long")).alias("n_unique"))
    return arrivals(rows)


# --- tokens and per-message counts -----------------------------------------

def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every arrival: seq, pos, word."""
    return wordops.tokenize(feed_arrivals(spark, tables_dir, "text"))


def tokenize_messages_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old program's pieces of every arrival: seq, pos, word (empty pieces kept)."""
    return wordops.tokenize(feed_arrivals(spark, tables_dir, "text"), legacy=True)


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: n_tokens and n_unique (counted before copies are removed,
    so only narrow rows are shuffled)."""
    return arrivals(wordops.unique_word_count(read_table(spark, tables_dir, "tweets").select("seq", "text")))


def message_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival and distinct word: tf."""
    return wordops.row_term_frequencies(feed_arrivals(spark, tables_dir, "text"))


# --- corpus totals -----------------------------------------------------------

def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all arrivals."""
    return wordops.word_count(feed_arrivals(spark, tables_dir, "text"))


def word_totals_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals under the old program's word rule (empty pieces are words)."""
    return wordops.word_count(feed_arrivals(spark, tables_dir, "text"), legacy=True)


def word_totals_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals within each language tag, tags taken exactly as sent."""
    return wordops.word_count(feed_arrivals(spark, tables_dir, "text", "lang"), by=["lang"]) \
        .select("lang", "word", "n")


def word_totals_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals per author. The grouping key is (author, word), so a very
    active author's words still spread over all reducers."""
    return wordops.word_count(feed_arrivals(spark, tables_dir, "text", "user_id"), by=["user_id"]) \
        .select("user_id", "word", "n")


def daily_word_totals(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Word totals per UTC day of arrival, written partitioned by day.

    Returns the written table read back.
    """
    feed = feed_arrivals(spark, tables_dir, "text", "received_at").withColumn("day", utc_day("received_at"))
    counts = wordops.word_count(feed, by=["day"])
    path = out_path or work_path(spark, "daily-word-count")
    counts.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(counts.schema).parquet(path).select("day", "word", "n")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: arrivals containing it (n_tweets) and total occurrences (n)."""
    return wordops.document_frequency(feed_arrivals(spark, tables_dir, "text"), unique_rows=True)


def sorted_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals with pos, the 0-based rank in ascending code-point order."""
    return wordops.sort_vocabulary(word_totals(spark, tables_dir))


def published_word_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          layout: str = "plain", single_file: bool = False) -> DataFrame:
    """Write word totals as text lines sorted by word ("word    n", or aligned
    at column 29), then return the written lines read back in order."""
    counts = word_totals(spark, tables_dir)
    path = out_path or work_path(spark, "word-counts")
    write_lines(counts.select("word", count_line("word", "n", layout).alias("text")),
                path, order="word", single_file=single_file)
    return read_ordered_lines(spark, path)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words: rank, word, n (ties by word)."""
    return wordops.top_k(word_totals(spark, tables_dir), k).select("rank", "word", "n")


def top_words_by_lang(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each language tag."""
    return wordops.top_k(word_totals_by_lang(spark, tables_dir), k, by=["lang"]) \
        .select("lang", "rank", "word", "n")


def hashtag_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of hashtag and mention words: kind, word, n."""
    return wordops.community_words(feed_arrivals(spark, tables_dir, "text")).select("kind", "word", "n")


def top_hashtags_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of each UTC day."""
    feed = feed_arrivals(spark, tables_dir, "text", "received_at").withColumn("day", utc_day("received_at"))
    tags = wordops.community_words(feed, by=["day"]).where(F.col("kind") == "hashtag")
    return wordops.top_k(tags, k, by=["day"]).select("day", "rank", "word", "n")


def daily_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (UTC day, word) pairs of all arrivals with their occurrences `c`.

    A day whose messages have no words has one pair with a null word and `c` 0."""
    feed = feed_arrivals(spark, tables_dir, "text", "received_at").withColumn("day", utc_day("received_at"))
    return (feed.select("day", F.explode_outer(words("text")).alias("word"))
                .groupBy("day", "word").agg(F.count("word").alias("c")))


def new_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct words (n_words) and words never seen before (n_new),
    neither in the published totals nor on an earlier day.

    Both counts come from one (day, word) aggregate; the published words are
    matched with an outer join (broadcast when the optimizer's size estimate
    allows) so the join is not pushed below that aggregate.
    """
    day_words = daily_words(spark, tables_dir)
    known = read_table(spark, tables_dir, "word_totals").select("word", F.lit(True).alias("_known"))
    first_day = (day_words.where("word is not null").groupBy("word").agg(F.min("day").alias("day"))
                          .join(known, "word", "left")
                          .where(F.col("_known").isNull())
                          .groupBy("day").agg(F.count(F.lit(1)).alias("n_new")))
    per_day = day_words.groupBy("day").agg(F.count("word").alias("n_words"))
    return (per_day.join(first_day, "day", "left")
                   .select("day", "n_words", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct words and word occurrences over that day and all earlier days.

    Both come from one (day, word) aggregate: first-seen days per word, and
    occurrences per day.
    """
    day_words = daily_words(spark, tables_dir)
    per_day = day_words.groupBy("day").agg(F.sum("c").alias("_t"))
    first_seen = (day_words.where("word is not null").groupBy("word").agg(F.min("day").alias("day"))
                           .groupBy("day").agg(F.count(F.lit(1)).alias("_w")))
    # One row per day: the running sums run over a table of days only.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.join(first_seen, "day", "left")
                   .select("day",
                           F.sum(F.coalesce("_w", F.lit(0))).over(w).cast("long").alias("n_words_to_date"),
                           F.sum("_t").over(w).cast("long").alias("n_tokens_to_date")))


# --- distinct-word counts and their medians ---------------------------------

def unique_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many arrivals have each number of distinct words."""
    return medians.value_histogram(_unique_counts(spark, tables_dir), "n_unique", n_col="n_tweets")


def median_unique_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: arrivals (n_tweets) and the median of their distinct-word counts."""
    hist = unique_count_histogram(spark, tables_dir)
    return hist.agg(F.coalesce(F.sum("n_tweets"), F.lit(0)).cast("long").alias("n_tweets"),
                    F.percentile(F.col("n_unique").cast("double"), F.lit(0.5), F.col("n_tweets")).alias("median"))


def median_unique_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: arrivals, median, min and max of distinct words per message."""
    feed = _unique_counts(spark, tables_dir, "received_at").withColumn("day", utc_day("received_at"))
    hist = feed.groupBy("day", "n_unique").agg(F.count(F.lit(1)).alias("n"))
    return hist.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_tweets"),
        F.percentile(F.col("n_unique").cast("double"), F.lit(0.5), F.col("n")).alias("median"),
        F.min("n_unique").alias("min_unique"), F.max("n_unique").alias("max_unique"))


def unique_words_summary_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language tag: arrivals, word occurrences, and min, median and max
    of distinct words per message."""
    feed = arrivals(wordops.unique_word_count(read_table(spark, tables_dir, "tweets").select("seq", "text", "lang"),
                                              keep=["lang"]))
    hist = feed.groupBy("lang", "n_unique").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("t"))
    return hist.groupBy("lang").agg(
        F.sum("n").cast("long").alias("n_tweets"),
        F.sum("t").cast("long").alias("n_tokens"),
        F.min("n_unique").alias("min_unique"),
        F.percentile(F.col("n_unique").cast("double"), F.lit(0.5), F.col("n")).alias("median_unique"),
        F.max("n_unique").alias("max_unique"))


def running_median_unique_words(spark: SparkSession, tables_dir: str, blocks: int | None = None) -> DataFrame:
    """After each arrival, in seq order: its n_unique and the median of n_unique
    over all arrivals so far.

    Distinct-word counts are computed in the scan's stage, so only narrow
    (seq, n_unique) rows are shuffled. They are range-partitioned by seq once;
    removing reloaded copies (a hash `distinct`, copies agree in every column)
    and the running median both reuse that partitioning.
    """
    narrow = (read_table(spark, tables_dir, "tweets")
              .select("seq", F.coalesce(n_unique(words("text")), F.lit(0).cast("long")).alias("n_unique")))
    return _blocked_median(narrow, blocks, []).select("seq", "n_unique", "median")


def _blocked_median(narrow: DataFrame, blocks: int | None, keys: list[str]) -> DataFrame:
    """Range-partition narrow (keys, seq, n_unique) rows, drop copies within that
    partitioning and run the running median over it. The narrow rows are kept
    while the range partitioning samples them, so the tokenizer runs once; the
    running median fixes its blocks in a checkpoint before they are released."""
    from pyspark import StorageLevel

    source = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = source.repartitionByRange(blocks or medians.block_count(source), *keys, "seq").distinct()
        return medians.running_median(counts, "n_unique", "seq", by=keys, partitioned=True)
    finally:
        source.unpersist()


def rolling_median_unique_words(spark: SparkSession, tables_dir: str, last: int = 1000, hours: float = 24) -> DataFrame:
    """After each arrival: its n_unique, and the median of n_unique over the latest `last`
    arrivals (median_last_n) and over those received within the latest `hours` (median_last_h)."""
    counts = _unique_counts(spark, tables_dir, "received_at").withColumn("received", F.unix_micros("received_at")).drop("received_at")
    placed = dense_positions(counts, ["seq"], "place")
    by_count = rolling_median(placed, "n_unique", "seq", "place", last, median_col="median_last_n")
    by_time = rolling_median(placed, "n_unique", "seq", "received", int(hours * 3_600_000_000), median_col="median_last_h")
    return (placed.select("seq", "n_unique").join(by_count, "seq").join(by_time, "seq")
            .select("seq", "n_unique", "median_last_n", "median_last_h"))


def running_median_unique_words_by(spark: SparkSession, tables_dir: str, key: str,
                                   key_expr=None, blocks: int | None = None) -> DataFrame:
    """Running median of distinct words per message within groups of `key`.

    Distinct-word counts are computed in the scan's stage; the narrow rows
    (key, seq, n_unique) are range-partitioned by (key, seq), copies (equal in
    every column) are removed by a hash `distinct` within that partitioning,
    which then serves as the running median's blocks.
    """
    tweets = read_table(spark, tables_dir, "tweets")
    key_col = F.col(key) if key_expr is None else key_expr
    narrow = tweets.select(key_col.alias(key), "seq",
                           F.coalesce(n_unique(words("text")), F.lit(0).cast("long")).alias("n_unique"))
    return _blocked_median(narrow, blocks, [key]) \
        .select(key, "seq", "n_unique", "median")


def running_median_unique_words_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running median of distinct words per message within each language tag."""
    return running_median_unique_words_by(spark, tables_dir, "lang")


def running_median_unique_words_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running median per author; a very active author is spread over many blocks."""
    return running_median_unique_words_by(spark, tables_dir, "user_id")


def running_median_unique_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running median that restarts each UTC day of arrival."""
    return running_median_unique_words_by(spark, tables_dir, "day", utc_day("received_at"))


def published_medians(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Write the running median of distinct words per message as text, one
    line per arrival in seq order ("11", "12.5"), then return the written
    lines read back in order."""
    from wordtide.functions.text import median_text

    meds = running_median_unique_words(spark, tables_dir)
    path = out_path or work_path(spark, "medians")
    write_lines(meds.select("seq", median_text("median").alias("text")), path, order="seq",
                single_file=single_file)
    return read_ordered_lines(spark, path)
