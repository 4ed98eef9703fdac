"""Tokenizer, distinct-word counts and the small formatting functions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from wordtide.functions.text import count_line, legacy_words, median_text, n_unique, utc_day, words
from wordtide.operators import words as wordops
from wordtide.plans import feed, quality

# Three short messages, one per line, made up for the test.
GOLDEN = [
    "is #spark the answer? @ana_dev http://ex.am/p1 #data",
    "talk: ana, bo on #spark and the art of #data http://ex.am/p2",
    "big data is big. on how #spark is used for small jobs: http://ex.am/p3 #etl",
]

# text, default words, distinct words, legacy pieces
EDGE_CASES = [
    ("", [], 0, [""]),
    ("   ", [], 0, ["", "", ""]),
    ("a  b", ["a", "b"], 2, ["a", "", ""]),
    ("a\tb", ["a", "b"], 2, ["a\t"]),
    (" a a ", ["a", "a"], 1, ["", "a", "a"]),
    ("A a a.", ["A", "a", "a."], 3, ["A", "a", "a"]),
    ("a\x0bb", ["a", "b"], 2, ["a\x0b"]),
    ("a\xa0b", ["a\xa0b"], 1, ["a\xa0"]),
    ("é z", ["é", "z"], 2, ["é", ""]),
    ("a\r\nb\fc", ["a", "b", "c"], 3, ["a\r\nb\f"]),
    (None, [], 0, None),
]


def test_word_rules_on_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(EDGE_CASES)], "id int, text string")
    rows = df.select("id", words("text").alias("w"), n_unique(words("text")).alias("u"),
                     legacy_words("text").alias("l")).orderBy("id").collect()
    for row, (text, want_words, want_unique, want_legacy) in zip(rows, EDGE_CASES):
        assert row.w == want_words, text
        assert row.u == want_unique, text
        assert row.l == want_legacy, text


def test_golden_word_counts(spark):
    df = spark.createDataFrame(list(enumerate(GOLDEN)), "seq long, text string")
    counts = {r.word: r.n for r in wordops.word_count(df).collect()}
    assert len(counts) == 25
    assert sum(counts.values()) == 32
    assert counts["#spark"] == 3 and counts["is"] == 3
    assert all(counts[w] == 2 for w in ("the", "#data", "on"))
    assert counts["big"] == 1 and counts["big."] == 1
    assert min(counts) == "#data" and max(counts) == "used"


def test_golden_running_medians(spark):
    from wordtide.operators import medians

    df = wordops.with_unique_count(spark.createDataFrame(list(enumerate(GOLDEN)), "seq long, text string"))
    rows = medians.running_median(df, "n_unique", "seq").orderBy("seq").collect()
    assert [(r.n_unique, r.median) for r in rows] == [(7, 7.0), (11, 9.0), (13, 11.0)]


def test_golden_legacy_cuts_last_character(spark):
    df = spark.createDataFrame(list(enumerate(GOLDEN)), "seq long, text string")
    last = [r.word for r in wordops.tokenize(df, legacy=True)
            .groupBy("seq").agg(F.max_by("word", "pos").alias("word")).orderBy("seq").collect()]
    assert last == ["#dat", "http://ex.am/p", "#et"]


def test_unique_word_count_counts_tokens_and_distinct(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, None), (3, " \t ")], "seq long, text string")
    got = {r.seq: (r.n_tokens, r.n_unique) for r in wordops.unique_word_count(df).collect()}
    assert got == {1: (3, 2), 2: (0, 0), 3: (0, 0)}


def test_term_frequencies_laws(spark):
    df = spark.createDataFrame(list(enumerate(GOLDEN)), "seq long, text string")
    tf = wordops.term_frequencies(df).groupBy("seq").agg(F.sum("tf").alias("t"), F.count("*").alias("d"))
    per = wordops.unique_word_count(df)
    bad = tf.join(per, "seq").where((F.col("t") != F.col("n_tokens")) | (F.col("d") != F.col("n_unique")))
    assert bad.count() == 0


def test_frequencies_within_rows_equal_the_grouped_ones(spark):
    texts = [*GOLDEN, None, "", "a", "a a a b a", "é e é " * 500]
    df = spark.createDataFrame(list(enumerate(texts)), "seq long, text string")
    assert sorted(wordops.row_term_frequencies(df).collect()) == sorted(wordops.term_frequencies(df).collect())


def test_no_job_on_the_feed_shuffles_message_text(spark, tables_dir):
    for job in (feed.word_totals, feed.top_words, feed.sorted_vocabulary, feed.word_document_frequency,
                feed.tokenize_messages, feed.message_term_frequencies, quality.word_count_deduped):
        plan = job(spark, tables_dir)._jdf.queryExecution().explainString(
            spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert not any("text#" in columns or "_words#" in columns for columns in shuffled), job.__name__


def test_count_line_layouts(spark):
    df = spark.createDataFrame([("is", 3), ("a" * 30, 12)], "word string, n long")
    plain = [r[0] for r in df.select(count_line("word", "n")).collect()]
    aligned = [r[0] for r in df.select(count_line("word", "n", "aligned")).collect()]
    assert plain == ["is    3", "a" * 30 + "    12"]
    assert aligned[0] == "is" + " " * 26 + "3" and aligned[0].index("3") == 28
    assert aligned[1] == "a" * 30 + " 12"


def test_median_text(spark):
    df = spark.createDataFrame([(11.0,), (12.5,), (0.0,), (-3.5,)], "m double")
    assert [r[0] for r in df.select(median_text("m")).collect()] == ["11", "12.5", "0", "-3.5"]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-11-02 23:30:00+00:00' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = df.select(utc_day("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2026-11-02"
