"""Medians over the latest rows against brute force, for any block count."""

from __future__ import annotations

import random
from statistics import median

import pytest

from wordtide.operators.ordering import running_value
from wordtide.operators.rolling_medians import rolling_median


def made_up_rows(late):
    """Groups of uneven size, one with most rows, in bursts and with gaps; some rows late, some values null."""
    rng, rows, clock = random.Random(3), [], 0
    for seq in range(900):
        clock += rng.choice([0, 0, 1, 2, 40 if rng.random() < 0.05 else 1])
        group = rng.choice(["busy"] * 6 + ["b", None])
        back = rng.choice([1, 7, 120]) if late and rng.random() < 0.1 else 0
        rows.append((group, seq, clock - back, None if rng.random() < 0.05 else rng.randint(-3, 9)))
    return rows


def brute_force(rows, span):
    out = {}
    for group, seq, at, _ in rows:
        own = [v for g, s, a, v in rows if g == group and s <= seq and a > at - span and v is not None]
        out[group, seq] = median(own) if own else None
    return out


@pytest.mark.parametrize("late", [False, True])
def test_equal_to_brute_force(spark, late):
    rows = made_up_rows(late)
    df = spark.createDataFrame(rows, "g string, seq long, at long, v long").repartition(5).cache()
    for span, blocks in ((25, 1), (25, 6), (1, 4)):
        found = rolling_median(df, "v", "seq", "at", span, by=["g"], blocks=blocks).collect()
        assert {(r.g, r.seq): r.median for r in found} == brute_force(rows, span)
        assert len(found) == len(rows)


def test_one_series_and_empty_table(spark):
    df = spark.createDataFrame([(i, i, i % 7) for i in range(200)], "seq long, at long, v long")
    found = {r.seq: r.median for r in rolling_median(df, "v", "seq", "at", 10, blocks=3).collect()}
    assert found == {i: median(j % 7 for j in range(max(0, i - 9), i + 1)) for i in range(200)}
    assert rolling_median(df.limit(0), "v", "seq", "at", 10).collect() == []


def test_running_sums_and_maxima(spark):
    rows = [(g, i, v) for g, i, _, v in made_up_rows(False)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(5)
    for highest, combine in ((False, sum), (True, max)):
        found = {(r.g, r.i): r.running for r in running_value(df, "v", ["i"], ["g"], highest=highest).collect()}
        for group, i, _ in rows[::23]:
            own = [v for g, j, v in rows if g == group and j <= i and v is not None]
            assert found[group, i] == (combine(own) if own else (None if highest else 0))
