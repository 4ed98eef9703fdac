"""Jobs that continue published results instead of recomputing them.

`merge_word_totals` folds a batch of new messages into a word totals table.
Without a transactional table format, the table is a folder of versions:

    <table>/v=0/            the published totals, copied once
    <table>/v=<k>/          the words batch k changed, with their new totals
    <table>/_applied/v=<k>  marker naming the batch id applied as version k

The table's current content is the newest row of every word among marked
versions since the newest full one (the copy, or a compaction). Applying a batch reads the current rows of the batch's words only,
writes their new totals as the next version, then writes the marker, so a
batch writes as many rows as it has distinct words, not the whole table. A
batch id that already has a marker is skipped, so replaying a batch changes
nothing, and a crash between the two writes leaves an unmarked version that
the retry overwrites.

`continue_running_median` continues the running median from a saved
histogram of distinct-word counts and saves the updated histogram.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.operators import medians
from wordtide.plans.feed import _unique_counts, feed_arrivals
from wordtide.session import work_path
from wordtide.sources.tables import read_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _applied(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(version, batch id, holds every word) of every marked version, oldest first."""
    fs, root = _fs(spark, f"{table}/_applied")
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v="):
            stream = fs.open(st.getPath())
            try:
                body = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            out.append((int(name[2:]), body["batch_id"], bool(body.get("full", False))))
    return sorted(out)


def _mark(spark: SparkSession, table: str, version: int, batch_id: str, full: bool = False) -> None:
    fs, p = _fs(spark, f"{table}/_applied/v={version}")
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(json.dumps({"batch_id": batch_id, "full": full}).encode("utf-8")))
    finally:
        stream.close()


def totals_version(spark: SparkSession, table: str) -> int:
    """The newest marked version of a totals table, -1 when it has none."""
    applied = _applied(spark, table)
    return applied[-1][0] if applied else -1


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals: the newest row of every word among marked versions,
    starting from the newest version that holds every word."""
    applied = _applied(spark, table)
    if not applied:
        raise FileNotFoundError(f"no committed version in {table}")
    start = max(i for i, (_, _, full) in enumerate(applied) if full)
    versions = [v for v, _, _ in applied[start:]]
    rows = spark.read.option("basePath", table).parquet(*[f"{table}/v={v}" for v in versions])
    return (rows.groupBy("word")
                .agg(F.max_by(F.struct("n", "last_seen"), F.col("v")).alias("_row"))
                .select("word", "_row.n", "_row.last_seen"))


def compact_totals(spark: SparkSession, table: str) -> int:
    """Write the current totals as a new version holding every word, so reads
    start there; earlier versions stay in place. Returns the new version."""
    applied = _applied(spark, table)
    v = applied[-1][0] + 1
    read_totals(spark, table).write.mode("overwrite").parquet(f"{table}/v={v}")
    _mark(spark, table, v, f"compaction-{v}", full=True)
    return v


def create_totals_table(spark: SparkSession, table: str, totals: DataFrame) -> None:
    """Start a totals table from published totals (word, n, last_seen) as version 0."""
    if totals_version(spark, table) >= 0:
        return
    totals.select("word", "n", "last_seen").write.mode("overwrite").parquet(f"{table}/v=0")
    _mark(spark, table, 0, "initial", full=True)


def batch_word_totals(batch: DataFrame, text: str = "text", ts: str = "received_at") -> DataFrame:
    """Per word of a batch: occurrences and the latest arrival time of a message containing it."""
    return (batch.select(ts, F.explode(words(text)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("last_seen")))


def fold_totals(current: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """New totals of the batch's words: old n (0 if new) plus the batch's n;
    last_seen is the batch's."""
    old = current.select("word", F.col("n").alias("_old"))
    return (batch_counts.join(old, "word", "left")
                        .select("word", (F.coalesce("_old", F.lit(0)) + F.col("n")).cast("long").alias("n"),
                                "last_seen"))


def merge_batch(spark: SparkSession, table: str, batch_counts: DataFrame, batch_id: str) -> bool:
    """Apply one batch's word totals to the table once. Returns False when the
    batch was already applied."""
    applied = _applied(spark, table)
    if any(b == batch_id for _, b, _ in applied):
        return False
    if not applied:
        raise FileNotFoundError(f"create the totals table {table} first")
    v = applied[-1][0]
    counts = batch_counts.persist()
    try:
        current = read_totals(spark, table).join(counts.select("word"), "word", "left_semi")
        fold_totals(current, counts).write.mode("overwrite").parquet(f"{table}/v={v + 1}")
    finally:
        counts.unpersist()
    _mark(spark, table, v + 1, batch_id)
    return True


def merge_word_totals(spark: SparkSession, tables_dir: str, table: str | None = None,
                      batch_id: str | None = None) -> DataFrame:
    """Fold the word counts of all feed arrivals into a copy of the published
    word totals table; returns the table after the merge.

    The batch id defaults to a fingerprint of all its `seq` values, so running
    the job twice on the same feed applies it once.
    """
    table = table or work_path(spark, "word-totals")
    create_totals_table(spark, table, read_table(spark, tables_dir, "word_totals"))
    batch = feed_arrivals(spark, tables_dir, "text", "received_at")
    if batch_id is None:
        digest = F.xxhash64("seq")
        stats = batch.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first()
        batch_id = f"feed:{stats[0]}:{stats[1]}:{stats[2]}"
    merge_batch(spark, table, batch_word_totals(batch), batch_id)
    return read_totals(spark, table)


def continue_running_median(spark: SparkSession, tables_dir: str, history_out: str | None = None) -> DataFrame:
    """Running median of distinct words per message over the published
    histogram of earlier messages plus every arrival so far; the updated
    histogram is saved for the next run."""
    prior = read_table(spark, tables_dir, "unique_count_history") \
        .select("n_unique", F.col("n_tweets").alias("n"))
    counts = _unique_counts(spark, tables_dir)
    out = medians.running_median(counts, "n_unique", "seq", prior=prior).select("seq", "n_unique", "median")
    updated = (medians.value_histogram(counts, "n_unique", n_col="n")
               .unionByName(prior)
               .groupBy("n_unique").agg(F.sum("n").cast("long").alias("n_tweets")))
    updated.write.mode("overwrite").parquet(history_out or work_path(spark, "unique-count-history"))
    return out
