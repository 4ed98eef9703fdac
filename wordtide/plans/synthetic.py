"""Synthetic message corpora for load tests.

One line per feed arrival. A line holds k words, k uniform on 0..max_words,
joined by single spaces; each word encodes an integer uniform on [0, vocab).
Every draw is a 64-bit hash of (seed, seq, slot), so the corpus depends only
on the seed and the arrivals, never on partitioning, and a rerun is identical.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.plans.files import run_text_features
from wordtide.session import work_path
from wordtide.sources.tables import read_table
from wordtide.sources.text_files import read_ordered_lines, write_lines

# The word code: decimal digits, least significant first, each mapped by
# position from DIGITS to LETTERS. The integer 0 encodes as the empty word.
DIGITS = "0123456789"
LETTERS = "adg#369beh"

_COUNT_SLOT = -1  # hash slot of a line's word count; word slots are 0, 1, 2, ...


def encode_number(n: Column) -> Column:
    """Word for a non-negative integer: reversed digits mapped to letters."""
    return F.when(n == 0, F.lit("")).otherwise(F.translate(F.reverse(n.cast("string")), DIGITS, LETTERS))


def _draw(seed: int, seq: Column, slot: Column, bound: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), seq, slot), F.lit(bound))


def corpus(seqs: DataFrame, max_words: int = 69, vocab: int = 1_000_000, seed: int = 42,
           partitions: int | None = None) -> DataFrame:
    """One synthetic line per `seq` of `seqs`: seq, text.

    Lines are range-partitioned by seq, every word slot becomes a row so the
    word expressions run in generated code, and each line's words (at most
    `max_words`) are joined back within the same partitioning. The output stays
    range-partitioned by seq, so writing it in seq order needs no further shuffle.
    """
    if max_words < 0 or vocab < 1:
        raise ValueError("max_words must be >= 0 and vocab >= 1")
    parts = partitions or int(seqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seq = F.col("seq")
    k = _draw(seed, seq, F.lit(_COUNT_SLOT), max_words + 1).cast("int")
    slots = (seqs.repartitionByRange(parts, "seq")
                 .select("seq", F.posexplode_outer(F.array_repeat(F.lit(0), k)).alias("slot", "_zero")))
    word = F.when(F.col("slot").isNotNull(), encode_number(_draw(seed, seq, F.col("slot"), vocab)))
    lines = (slots.select("seq", "slot", word.alias("word"))
                  .groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("slot", "word"))).alias("_words")))
    return lines.select("seq", F.array_join(F.col("_words.word"), " ").alias("text"))


def generate_corpus(spark: SparkSession, tables_dir: str, max_words: int = 69, vocab: int = 1_000_000,
                    seed: int = 42, out_path: str | None = None) -> DataFrame:
    """Synthetic corpus with one line per distinct feed arrival (tweets.seq).

    With `out_path`, the lines are also written as text files in seq order.
    """
    seqs = read_table(spark, tables_dir, "tweets").select("seq").distinct()
    lines = corpus(seqs, max_words, vocab, seed)
    if out_path:
        write_lines(lines, out_path, order="seq")
    return lines


def corpus_load_test(spark: SparkSession, tables_dir: str, seed: int = 42, work: str | None = None) -> DataFrame:
    """Generate the corpus, write it as text files, run both text features on
    it end to end, and report n_lines, n_tokens, n_words and final_median.

    The wall time of the end-to-end run is written to `<work>/report.json`.
    """
    work = work or work_path(spark, "corpus-load-test")
    start = time.time()
    generate_corpus(spark, tables_dir, seed=seed, out_path=f"{work}/corpus")
    summary = run_text_features(spark, f"{work}/corpus", f"{work}/word_counts", f"{work}/medians")
    summary.collect()
    elapsed = time.time() - start
    counts = read_ordered_lines(spark, f"{work}/word_counts")
    n = F.regexp_extract("text", r" {4}([0-9]+)$", 1).cast("long")
    sizes = counts.agg(F.count(F.lit(1)).cast("long").alias("n_words"),
                       F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_tokens")).first()
    lines = read_ordered_lines(spark, f"{work}/medians")
    last = lines.agg(F.count(F.lit(1)).cast("long").alias("n_lines"),
                     F.max_by("text", "seq").cast("double").alias("final_median")).first()
    row = {"n_lines": last["n_lines"], "n_tokens": sizes["n_tokens"], "n_words": sizes["n_words"],
           "final_median": last["final_median"]}
    _write_report(spark, f"{work}/report.json", {"seconds": elapsed, **row})
    return spark.createDataFrame([row], "n_lines bigint, n_tokens bigint, n_words bigint, final_median double")


def _write_report(spark: SparkSession, path: str, body: dict) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(json.dumps(body).encode("utf-8")))
    finally:
        stream.close()
