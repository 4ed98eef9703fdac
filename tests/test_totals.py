"""Upserts into a versioned totals table, and continuing a running median."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wordtide.plans import totals


def test_merge_applies_each_batch_once(spark, scratch):
    table = os.path.join(scratch, "totals")
    t0 = dt.datetime(2026, 1, 1)
    old = spark.createDataFrame([("a", 5, t0), ("b", 1, t0)], "word string, n long, last_seen timestamp")
    totals.create_totals_table(spark, table, old)
    t1 = dt.datetime(2026, 11, 3)
    batch = spark.createDataFrame([("a b a c", t1)], "text string, received_at timestamp")
    assert totals.merge_batch(spark, table, totals.batch_word_totals(batch), "b1") is True
    assert totals.merge_batch(spark, table, totals.batch_word_totals(batch), "b1") is False
    got = {r.word: (r.n, r.last_seen) for r in totals.read_totals(spark, table).collect()}
    assert got == {"a": (7, t1), "b": (2, t1), "c": (1, t1)}


def test_continue_running_median_saves_history(spark, tables_dir, scratch):
    out = os.path.join(scratch, "history")
    meds = totals.continue_running_median(spark, tables_dir, history_out=out)
    assert meds.where(F.col("median").isNull()).count() == 0
    hist = spark.read.parquet(out)
    prior = spark.read.parquet(os.path.join(tables_dir, "unique_count_history.parquet"))
    n_new = meds.count()
    total = hist.agg(F.sum("n_tweets")).first()[0]
    assert total == prior.agg(F.sum("n_tweets")).first()[0] + n_new


def test_compaction_keeps_the_totals(spark, scratch):
    table = os.path.join(scratch, "totals")
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 11, 3)
    totals.create_totals_table(spark, table, spark.createDataFrame(
        [("a", 5, t0)], "word string, n long, last_seen timestamp"))
    for i, text in enumerate(["a b", "b c", "c c"]):
        batch = spark.createDataFrame([(text, t1)], "text string, received_at timestamp")
        totals.merge_batch(spark, table, totals.batch_word_totals(batch), f"b{i}")
    before = {r.word: (r.n, r.last_seen) for r in totals.read_totals(spark, table).collect()}
    totals.compact_totals(spark, table)
    totals.merge_batch(spark, table, totals.batch_word_totals(
        spark.createDataFrame([("a", t1)], "text string, received_at timestamp")), "b3")
    after = {r.word: (r.n, r.last_seen) for r in totals.read_totals(spark, table).collect()}
    assert before == {"a": (6, t1), "b": (2, t1), "c": (3, t1)}
    assert after == {"a": (7, t1), "b": (2, t1), "c": (3, t1)}
