"""Approximate jobs held to their stated error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtide.functions.text import utc_day, words
from wordtide.plans import series, sketches
from wordtide.sources.tables import read_table


def test_distinct_words_within_five_percent(spark, tables_dir):
    tweets = read_table(spark, tables_dir, "tweets")
    exact = tweets.select(F.explode(words("text")).alias("w")).distinct().count()
    est = sketches.approx_distinct_words(spark, tables_dir).first().n_words_est
    assert abs(est - exact) <= 0.05 * exact


def test_daily_distinct_words_within_bounds(spark, tables_dir):
    tweets = read_table(spark, tables_dir, "tweets")
    exact = {r.day: r.n for r in tweets.select(utc_day("received_at").alias("day"),
                                                F.explode(words("text")).alias("w"))
             .distinct().groupBy("day").agg(F.count("*").alias("n")).collect()}
    est = {r.day: r.n_words_est for r in sketches.approx_distinct_words_daily(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_are_values_near_their_rank(spark, tables_dir):
    from wordtide.plans.feed import _unique_counts

    feed = _unique_counts(spark, tables_dir, "lang").toPandas()
    got = sketches.approx_unique_word_quantiles(spark, tables_dir).toPandas()
    for r in got.itertuples(index=False):
        vals = sorted(feed[feed["lang"].isna()]["n_unique"] if r.lang is None
                      else feed[feed["lang"] == r.lang]["n_unique"])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.n_unique]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_binned_running_median_error_bound(spark, tables_dir):
    exact = series.series_running_median(spark, tables_dir).select("series", "seq", "median")
    binned = series.series_binned_running_median(spark, tables_dir, width=1.0)
    worst = exact.join(binned, ["series", "seq"]).agg(F.max(F.abs(F.col("approx_median") - F.col("median")))).first()[0]
    assert worst <= 0.5


def test_random_series_shape(spark, tables_dir):
    got = series.random_series_running_median(spark, tables_dir, seed=42)
    keys = read_table(spark, tables_dir, "metric_points").select("series", "seq").distinct()
    assert got.count() == keys.count()
    bounds = got.agg(F.min("value"), F.max("value"), F.max(F.abs(F.col("median") * 2 - F.round(F.col("median") * 2)))).first()
    assert bounds[0] >= 1 and bounds[1] <= 70 and bounds[2] == 0
    errors = series.random_series_approx_error(spark, tables_dir, seed=42)
    assert errors.where((F.col("max_abs_error") > 69) | (F.col("mean_abs_error") > F.col("max_abs_error"))
                        | (F.col("final_abs_error") > F.col("max_abs_error"))).count() == 0
    assert errors.where((F.col("n") <= 5) & (F.col("max_abs_error") > 0)).count() == 0


def test_heavy_hitters_within_bounds(spark, tables_dir):
    from wordtide.operators import words as wordops
    from wordtide.plans.feed import feed_arrivals

    share, slack = 0.001, 0.0005
    exact = {r.word: r.n for r in wordops.word_count(feed_arrivals(spark, tables_dir, "text")).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in sketches.heavy_hitter_words(spark, tables_dir, share, slack).collect()}
    assert {w for w, n in exact.items() if n >= share * total} <= set(got)
    assert all(exact[w] >= (share - slack) * total for w in got)
    assert all(abs(got[w] - exact[w]) <= slack * total for w in got)


def test_frequent_words_on_skewed_tokens(spark):
    from wordtide.operators.frequent import frequent_words

    # Made-up tokens: one word holds a third of all occurrences, a long tail the rest.
    toks = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)] + [("warm",)] * 200
    df = spark.createDataFrame(toks, "word string").repartition(5)
    got = {r.word: r.n_est for r in frequent_words(df, share=0.02, slack=0.01).collect()}
    total = len(toks)
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.01 * total
    assert all(w in ("hot", "warm") for w in got)
