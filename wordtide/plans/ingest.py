"""Folding newly landed message files into the published statistics.

The word totals, the histogram of distinct words per message and the list of handled
files are published together, as numbered versions in one folder:

    <published>/data/<name>/words      words that this version changed, with their new totals
    <published>/data/<name>/histogram  the whole histogram
    <published>/data/<name>/files      one row for each file handled by this version
    <published>/_applied/v=<k>         marker naming the data folder of version k

Only marked versions are read, and the marker is written last, in one step. A run that
stops before it leaves data that nobody reads; a file is handled once, however often it
is offered.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import n_tokens, n_unique, words
from wordtide.operators import medians
from wordtide.operators.ordering import running_value
from wordtide.plans.totals import _applied, _mark, fold_totals
from wordtide.session import work_path
from wordtide.sources.tables import read_table

REPORT = ["file_path", "is_copy", "n_lines", "n_tokens", "n_new", "n_messages", "median"]
FILES_SCHEMA = ("file_path string, is_copy boolean, n_lines long, n_tokens long, n_new long, n_messages long, "
                "median double, same_as string, print1 decimal(38,0), print2 decimal(38,0)")
LAST_LINE = 2**63 - 1


def _versions(spark: SparkSession, published: str) -> list[str]:
    """Data folders of all published versions, oldest first."""
    return [f"{published}/data/{name}" for _, name, _ in _applied(spark, published)]


def start_published(spark: SparkSession, published: str, totals: DataFrame, histogram: DataFrame) -> None:
    """Publish word totals (word, n, last_seen) and a histogram (n_unique, n_tweets) as the
    first version. Does nothing where a version exists."""
    if not _versions(spark, published):
        no_files = spark.createDataFrame([], FILES_SCHEMA)
        _publish(spark, published, totals.select("word", "n", "last_seen"), histogram.select("n_unique", "n_tweets"), no_files)


def _publish(spark: SparkSession, published: str, totals: DataFrame, histogram: DataFrame, files: DataFrame) -> None:
    version, name = len(_versions(spark, published)), uuid.uuid4().hex
    for part, rows in (("words", totals), ("histogram", histogram), ("files", files)):
        rows.write.parquet(f"{published}/data/{name}/{part}")
    _mark(spark, published, version, name, full=version == 0)


def published_totals(spark: SparkSession, published: str) -> DataFrame:
    """The current word totals: each word's row in the newest version that has it."""
    rows = [spark.read.parquet(f"{folder}/words").withColumn("_version", F.lit(k)) for k, folder in enumerate(_versions(spark, published))]
    newest = F.max_by(F.struct("n", "last_seen"), "_version").alias("_row")
    return reduce(DataFrame.union, rows).groupBy("word").agg(newest).select("word", "_row.*")


def published_histogram(spark: SparkSession, published: str) -> DataFrame:
    return spark.read.parquet(f"{_versions(spark, published)[-1]}/histogram")


def handled_files(spark: SparkSession, published: str) -> DataFrame:
    """All files handled so far; `same_as` is the earlier file that a copy repeats."""
    return spark.read.schema(FILES_SCHEMA).parquet(*[f"{folder}/files" for folder in _versions(spark, published)])


def _profiled(lines: DataFrame) -> DataFrame:
    """One row per file: lines, words, and a fingerprint of all lines with their places."""
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)")).cast("decimal(38,0)")
    return lines.groupBy("file_path").agg(F.count("*").alias("n_lines"), F.sum(n_tokens(words("line"))).alias("n_tokens"),
                                          hashed(1).alias("print1"), hashed(2).alias("print2"))


def _with_originals(new: DataFrame, handled: DataFrame) -> DataFrame:
    """`new` files plus `same_as`: the file with the same lines that came first, if another did.
    Files of earlier runs come before all new ones."""
    same = ["n_lines", "print1", "print2"]
    candidates = handled.where("not is_copy").select(*same, F.lit(0).alias("run"), "file_path").union(
        new.select(*same, F.lit(1).alias("run"), "file_path"))
    first = candidates.groupBy(*same).agg(F.min(F.struct("run", "file_path"))["file_path"].alias("original"))
    return new.join(first, same).withColumn("same_as", F.when(F.col("original") != F.col("file_path"), F.col("original"))).drop("original")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_files(spark: SparkSession, published: str, lines: DataFrame, counted_at: Column | None = None) -> DataFrame:
    """Fold the files in `lines` (file_path, line_no, line) that were not handled before
    into the published tables, and report on every file of `lines`.

    Files are taken in order of their paths. A file with exactly the lines of an earlier
    one is a copy: it is listed with the path it repeats and counts nowhere. The report has
    is_copy, n_lines, n_tokens, n_new (distinct words that neither the totals nor earlier
    files had), n_messages (lines counted so far) and their median number of distinct words,
    as they stood once the file was handled. `counted_at` is the time that counted
    words get as last_seen (default: now).
    """
    handled = handled_files(spark, published)
    fresh = lines.join(handled.select("file_path"), "file_path", "left_anti")
    files = _stored(_with_originals(_profiled(fresh), handled), "landed-files")
    if not files.isEmpty():
        counted = fresh.join(files.where("same_as is null").select("file_path"), "file_path", "left_semi")
        current, histogram = published_totals(spark, published), published_histogram(spark, published)

        found = _stored(counted.select("file_path", F.explode(words("line")).alias("word")).groupBy("word").agg(
            F.count("*").alias("n"), F.min("file_path").alias("file_path")), "landed-words")
        new_words = found.join(current, "word", "left_anti").groupBy("file_path").agg(F.count("*").alias("n_new"))
        totals = fold_totals(current, found.select("word", "n", (F.current_timestamp() if counted_at is None else counted_at).alias("last_seen")))

        # A row without a value behind each file's lines receives the median at that point.
        per_line = _stored(counted.select("file_path", "line_no", n_unique(words("line")).alias("n_unique")), "landed-lines")
        ends = files.select("file_path", F.lit(LAST_LINE).alias("line_no"), F.lit(None).cast("long").alias("n_unique"))
        prior = histogram.select("n_unique", F.col("n_tweets").alias("n"))
        running = medians.running_median(per_line.union(ends), "n_unique", ["file_path", "line_no"], prior=prior)
        at_end = running.where(F.col("line_no") == LAST_LINE).select("file_path", "median")

        before = histogram.agg(F.coalesce(F.sum("n_tweets"), F.lit(0)).alias("before"))             # one row
        added = files.withColumn("added", F.when(F.col("same_as").isNull(), F.col("n_lines")).otherwise(0))
        messages = (running_value(added, "added", ["file_path"]).join(F.broadcast(before))
                    .select("file_path", (F.col("running") + F.col("before")).alias("n_messages")))

        report = (files.join(new_words, "file_path", "left").join(at_end, "file_path").join(messages, "file_path")
                  .withColumns({"is_copy": F.col("same_as").isNotNull(), "n_new": F.coalesce("n_new", F.lit(0))}))
        merged = (per_line.groupBy("n_unique").agg(F.count("*").alias("n_tweets")).union(histogram.select("n_unique", "n_tweets"))
                  .groupBy("n_unique").agg(F.sum("n_tweets").alias("n_tweets")))
        _publish(spark, published, totals, merged, report.select(*spark.createDataFrame([], FILES_SCHEMA).columns))
    return handled_files(spark, published).join(lines.select("file_path").distinct(), "file_path", "left_semi").select(*REPORT)


def ingest_landed_files(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Fold the files that the `drop_lines` table describes into a copy of the published
    word totals and histogram; returns the report on each file."""
    published = published or work_path(spark, "published")
    start_published(spark, published, read_table(spark, tables_dir, "word_totals"), read_table(spark, tables_dir, "unique_count_history"))
    lines = read_table(spark, tables_dir, "drop_lines").select("file_path", "line_no", "line").dropDuplicates(["file_path", "line_no"])
    return ingest_files(spark, published, lines)
