"""Exact medians: edge vectors, prefix brute force, block independence."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from wordtide.operators import median_windows, medians
from wordtide.operators.median_windows import running_median_windowed

# values in order -> running medians
VECTORS = [
    ([5], [5]),
    ([5, 5], [5, 5]),
    ([11, 13], [11, 12]),
    ([1, 70], [1, 35.5]),
    ([3, 1, 2, 2, 9], [3, 2, 2, 2, 2]),
    ([5, 7, 0], [5, 6, 5]),
    ([71, 200, 8469], [71, 135.5, 200]),
    ([None, 4, None, -2], [None, 4, 4, 1]),
]


def _frame(spark, series):
    rows = [(f"k{k}", i, v) for k, values in enumerate(series) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, seq long, value long")


@pytest.mark.parametrize("blocks", [1, 3])
def test_edge_vectors(spark, blocks):
    out = medians.running_median(_frame(spark, [v for v, _ in VECTORS]), "value", "seq", by=["key"],
                                 blocks=blocks).collect()
    got = {(r.key, r.seq): r.median for r in out}
    for k, (_, want) in enumerate(VECTORS):
        assert [got[(f"k{k}", i)] for i in range(len(want))] == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, value long")
    assert medians.running_median(df, "value", "seq").count() == 0


def _brute(values):
    out, seen = [], []
    for v in values:
        if v is not None:
            seen.append(v)
        out.append(float(statistics.median(seen)) if seen else None)
    return out


@pytest.mark.parametrize("blocks", [1, 2, 7, 16])
def test_matches_brute_force_and_ignores_blocks(spark, blocks):
    rng = random.Random(7)
    # One hot key holding most rows, several small keys, a null key, negatives and nulls.
    keys = ["hot"] * 600 + [f"k{i}" for i in range(20) for _ in range(rng.randint(1, 15))] + [None] * 9
    rng.shuffle(keys)
    rows = [(k, i * 3 + 1, rng.choice([None] + list(range(-5, 40)))) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, seq long, value long")
    got = {(r.key, r.seq): r.median
           for r in medians.running_median(df, "value", "seq", by=["key"], blocks=blocks).collect()}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    for k, pts in by_key.items():
        pts.sort()
        want = _brute([v for _, v in pts])
        assert [got[(k, s)] for s, _ in pts] == want


def test_global_series_with_prior_histogram(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 30) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value long")
    full = {r.seq: r.median for r in medians.running_median(df, "value", "seq", blocks=5).collect()}
    head = df.where("seq < 150")
    prior = medians.value_histogram(head, "value")
    tail = medians.running_median(df.where("seq >= 150"), "value", "seq", prior=prior, blocks=3).collect()
    assert {r.seq: r.median for r in tail} == {s: m for s, m in full.items() if s >= 150}


def test_histogram_median_equals_last_running_median(spark):
    rng = random.Random(11)
    rows = [(f"s{i % 4}", i, float(rng.randint(-10, 10))) for i in range(300)]
    df = spark.createDataFrame(rows, "series string, seq long, value double")
    hist = medians.value_histogram(df, "value", by=["series"])
    med = {r.series: r.median for r in medians.histogram_median(hist, "value", by=["series"]).collect()}
    last = (medians.running_median(df, "value", "seq", by=["series"])
            .groupBy("series").agg(F.max_by("median", "seq").alias("m")).collect())
    assert {r.series: r.m for r in last} == med


def test_value_histogram_merges_signed_zero(spark):
    df = spark.createDataFrame([("a", 1, 0.0), ("a", 2, -0.0), ("a", 3, None)], "series string, seq long, value double")
    rows = medians.value_histogram(df, "value", by=["series"]).collect()
    assert [(r.value, r.n) for r in rows] == [(0.0, 2)]


def test_random_folded_normal_series_match_brute_force(spark):
    from wordtide.plans.series import folded_normal_value

    keys = spark.range(0, 3000).select((F.col("id") % 3).cast("string").alias("series"),
                                       (F.col("id") * 7).alias("seq"))
    df = keys.withColumn("value", folded_normal_value(42, "series", "seq"))
    rows = df.collect()
    assert all(1 <= r.value <= 70 for r in rows)
    got = {(r.series, r.seq): r.median
           for r in medians.running_median(df, "value", "seq", by=["series"], blocks=5).collect()}
    for s in ("0", "1", "2"):
        pts = sorted((r.seq, r.value) for r in rows if r.series == s)
        assert [got[(s, q)] for q, _ in pts] == _brute([v for _, v in pts])


def test_flagship_operator_on_text(spark):
    # Made-up messages; the last one is blank.
    df = spark.createDataFrame([(1, "a b"), (2, "a a a"), (3, "x y z w"), (4, "  ")], "seq long, text string")
    rows = medians.running_median_unique_words(df).orderBy("seq").collect()
    assert [(r.n_unique, r.median) for r in rows] == [(2, 2.0), (1, 1.5), (4, 2.0), (0, 1.5)]


def test_nullable_large_integer_keys(spark):
    rng = random.Random(5)
    base = 1_400_000_000_000_000_000
    keys = [base + 1, base + 2, None]
    rows = [(rng.choice(keys), i, rng.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "user_id long, seq long, value long")
    got = {(r.user_id, r.seq): r.median
           for r in medians.running_median(df, "value", "seq", by=["user_id"], blocks=6).collect()}
    for k in keys:
        pts = sorted((s, v) for u, s, v in rows if u == k)
        assert [got[(k, s)] for s, _ in pts] == _brute([v for _, v in pts])


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_windowed_running_median_matches_brute_force(spark, blocks):
    from wordtide.operators.median_windows import running_median_windowed

    rng = random.Random(blocks)
    # A hot key of continuous values with a drift, a key of heavy ties, small keys,
    # a null key, null values, and a block made only of null values.
    rows = [("hot", i, None if i % 37 == 0 else rng.gauss(0, 10) + i / 300.0) for i in range(2500)]
    rows += [("ties", 10_000 + i, float(rng.choice([1, 2, 2, 3]))) for i in range(700)]
    rows += [(f"s{i}", 20_000 + i * 3 + j, float(rng.randint(-5, 5))) for i in range(15) for j in range(i % 4 + 1)]
    rows += [(None, 30_000 + i, float(i % 7)) for i in range(40)]
    rows += [("nulls", 40_000 + i, None) for i in range(5)] + [("nulls", 40_010, 4.0)]
    df = spark.createDataFrame(rows, "key string, seq long, value double")
    got = {(r.key, r.seq): r.median
           for r in running_median_windowed(df, "value", "seq", by=["key"], blocks=blocks).collect()}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    for k, pts in by_key.items():
        pts.sort()
        want = _brute([v for _, v in pts])
        assert [got[(k, s)] for s, _ in pts] == pytest.approx(want, nan_ok=True), k


def test_blocks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(medians, "ROWS_PER_BLOCK", 100)
    assert medians.block_count(spark.range(950)) == 10
    assert medians.block_count(spark.range(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ranged_histogram_median_matches_percentile(spark):
    from wordtide.operators.median_windows import histogram_median_ranged

    rng = random.Random(2)
    # Continuous values, heavy ties with weights, small groups and a null group.
    rows = [("hot", rng.gauss(0, 5), 1) for _ in range(4000)]
    rows += [("ties", float(rng.choice([1, 2, 3])), rng.randint(1, 50)) for _ in range(300)]
    rows += [(f"s{i}", float(rng.randint(-3, 3)), rng.randint(1, 3)) for i in range(12) for _ in range(i % 5 + 1)]
    rows += [(None, 7.0, 2), (None, 9.0, 1), ("one", 5.0, 1)]
    df = spark.createDataFrame(rows, "key string, value double, n long")
    got = {r.key: (r.n, r.median)
           for r in histogram_median_ranged(df, "value", "n", by=["key"], count_col="n", blocks=6).collect()}
    want = {r.key: (r.n, r.median)
            for r in medians.histogram_median(df, "value", "n", by=["key"], count_col="n").collect()}
    assert got == want


def test_nan_and_null_count_nowhere_for_any_block_count(spark):
    values = [3.0, float("nan"), 1.0, None, float("nan"), 8.0, 2.0, None, float("nan"), None]
    df = spark.createDataFrame(list(enumerate(values)), "seq long, v double")
    expected, seen = [], []
    for v in values:
        seen += [v] if v is not None and v == v else []
        expected.append(statistics.median(seen))
    for blocks in (1, 3, 10):
        for method in (medians.running_median, running_median_windowed):
            found = method(df, "v", "seq", blocks=blocks).orderBy("seq").collect()
            assert [r.median for r in found] == expected, (method.__name__, blocks)


def test_a_histogram_median_calls_no_python_for_each_group(spark):
    hist = spark.range(300).selectExpr("id % 100 as key", "id as value", "1 as n")
    found = median_windows.histogram_median_ranged(hist, "value", "n", by=["key"])
    assert "Pandas" not in found._jdf.queryExecution().toString()
    assert {r.key: r.median for r in found.collect()} == {k: k + 100.0 for k in range(100)}


def test_only_keys_of_several_blocks_ask_for_earlier_values(spark, monkeypatch):
    asked, value_ranges = set(), median_windows._value_ranges
    monkeypatch.setattr(median_windows, "_value_ranges", lambda spark, rows, *a: (
        asked.update(r["_kl"] for r in rows.select("_kl").distinct().collect()), value_ranges(spark, rows, *a))[1])
    df = spark.range(2000).selectExpr("if(id < 1000, 'long', concat('short', id)) as key", "id as seq", "id * 1.5D as value")
    found = running_median_windowed(df, "value", "seq", by=["key"], blocks=4)
    assert all(r.median == (r.seq * 0.75 if r.key == "long" else r.value) for r in found.collect())
    assert '["long"]' in asked and len(asked) < 4
