"""Running quantile estimates: every one within its rank error, whatever the blocks."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, bisect_right, insort

import pytest

from wordtide.operators.running_quantiles import running_quantiles
from wordtide.plans import series

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def assert_within_error(rows, value):
    """`rows` of one series in order: each estimate has a rank near the one asked for."""
    seen = []
    for row in rows:
        if row[value] is not None:
            insort(seen, row[value])
        n = len(seen)
        for name, p in QUANTILES.items():
            if not n:
                assert row[name] is None
                continue
            low, high = bisect_left(seen, row[name]) + 1, bisect_right(seen, row[name])
            assert high >= low                   # it occurs
            assert low - (0.01 * n + 1) <= p * n <= high + (0.01 * n + 1)
        assert not n or row["p50"] <= row["p95"] <= row["p99"]


@pytest.mark.parametrize("blocks", [1, 7])
def test_made_up_series_with_a_busy_key(spark, blocks):
    rng = random.Random(6)
    draw = lambda i: rng.choice([None, float("nan")]) if i < 3 or rng.random() < 0.03 else rng.lognormvariate(i / 2000, 2)
    rows = [(rng.choice(["busy", "busy", "busy", "b", None]), i, draw(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(5)
    found = running_quantiles(df, "v", "i", QUANTILES, by=["g"], blocks=blocks).collect()
    assert len(found) == len(rows)
    for group in ("busy", "b", None):
        assert_within_error(sorted((r for r in found if r.g == group), key=lambda r: r.i), "v")


def test_delivery_lags(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        found = series.running_lag_quantiles(spark, os.path.join(data_dir, folder))
        assert found.columns == ["seq", "lag_ms", "p50", "p95", "p99"]
        rows = found.orderBy("seq").collect()
        assert len(rows) == series.delivery_lags(spark, os.path.join(data_dir, folder)).count()
        assert_within_error(rows, "lag_ms")


def test_empty_table(spark):
    df = spark.createDataFrame([], "i long, v double")
    assert running_quantiles(df, "v", "i", QUANTILES).collect() == []
