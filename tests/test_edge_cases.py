"""Days without words, unusual line ends, and batches that only look alike.
All rows are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from wordtide.plans import feed, sketches, totals
from wordtide.streaming.file_streams import line_source

TWEETS = "seq long, tweet_id long, user_id long, created_at timestamp, received_at timestamp, lang string, text string"


def tables(spark, folder, rows):
    def at(day):
        return datetime(2026, 11, day, 12, tzinfo=timezone.utc)

    spark.createDataFrame([(s, s, 1, at(d), at(d), "en", t) for s, d, t in rows], TWEETS).write.parquet(f"{folder}/tweets.parquet")
    spark.createDataFrame([("old", 5, at(1))], "word string, n long, last_seen timestamp").write.parquet(f"{folder}/word_totals.parquet")
    return folder


def test_days_without_words_are_reported(spark, scratch):
    folder = tables(spark, scratch, [(1, 2, "a b old"), (2, 3, None), (3, 3, "  "), (4, 4, "b c")])
    day = lambda r: r.day.day
    assert {day(r): (r.n_words, r.n_new) for r in feed.new_words_per_day(spark, folder).collect()} == {2: (3, 2), 3: (0, 0), 4: (2, 1)}
    assert ({day(r): (r.n_words_to_date, r.n_tokens_to_date) for r in feed.vocabulary_growth(spark, folder).collect()}
            == {2: (3, 3), 3: (3, 3), 4: (4, 5)})
    assert {day(r): r.n_words_est for r in sketches.approx_distinct_words_daily(spark, folder).collect()} == {2: 3, 3: 0, 4: 2}


def test_daily_totals_without_any_word(spark, scratch):
    assert feed.daily_word_totals(spark, tables(spark, scratch, [(1, 2, None)])).collect() == []


def test_file_streams_read_date_folders(spark, scratch):
    for day in ("2026-11-02", "2026-11-03"):
        os.makedirs(f"{scratch}/in/{day}")
        with open(f"{scratch}/in/{day}/x.txt", "w") as f:
            f.write(day + "\n")
    query = (line_source(spark, f"{scratch}/in").writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination(60)
    assert {r.text for r in spark.read.parquet(f"{scratch}/out").collect()} == {"2026-11-02", "2026-11-03"}


def test_batches_of_equal_count_and_range_both_count(spark, scratch):
    first = tables(spark, f"{scratch}/1", [(1, 2, "a"), (2, 2, "a"), (4, 2, "a")])
    second = tables(spark, f"{scratch}/2", [(1, 2, "a"), (3, 2, "a"), (4, 2, "a")])
    totals.merge_word_totals(spark, first, f"{scratch}/totals")
    for _ in range(2):                       # the second call repeats the batch and changes nothing
        merged = totals.merge_word_totals(spark, second, f"{scratch}/totals")
        assert merged.where(F.col("word") == "a").first().n == 6
