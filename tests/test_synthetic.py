"""Synthetic corpus: word code, reproducibility and expected sizes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.plans import synthetic


def test_number_code(spark):
    df = spark.createDataFrame([(0,), (7,), (10,), (123,), (456789,), (999999,)], "n long")
    got = [r[0] for r in df.select(synthetic.encode_number(F.col("n"))).collect()]
    assert got == ["", "b", "ad", "#gd", "heb963", "hhhhhh"]


def test_corpus_is_reproducible_and_sized(spark):
    n = 20000
    seqs = spark.range(n).select(F.col("id").alias("seq"))
    a = synthetic.corpus(seqs, seed=5)
    b = synthetic.corpus(seqs.repartition(7), seed=5)
    assert a.exceptAll(b).count() == 0
    stats = a.select(F.size(words("text")).alias("k"), (F.col("text") == "").alias("blank")).agg(
        F.sum("k").alias("tokens"), F.sum(F.col("blank").cast("int")).alias("blank")).first()
    assert abs(stats.tokens - 34.5 * n) <= 81 * math.sqrt(n)
    assert abs(stats.blank - n / 70) <= 3 * math.sqrt(n / 70)
    bad = (a.select(F.explode(words("text")).alias("w"))
            .where(~F.col("w").rlike("^[adg#369beh]*[dg#369beh]$")).count())
    assert bad == 0
