"""P-square running median estimate."""

from __future__ import annotations

import os

import pytest

from wordtide.operators import p2
from wordtide.plans import feed, sketches

PAPER_EXAMPLE = [0.02, 0.15, 0.74, 3.39, 0.83, 22.37, 10.15, 15.43, 38.62, 15.92,
                 34.60, 10.28, 1.47, 0.40, 0.05, 11.39, 0.27, 0.42, 0.09, 11.37]


def test_short_series_is_exact():
    assert p2.p2_medians([11, 14, 17]) == [11, 12.5, 14]


def test_sixth_value_moves_no_marker():
    assert p2.p2_medians([11, 14, 17, 10, 12, 20]) == [11, 12.5, 14, 12.5, 12, 12]


def test_paper_example_final_estimate():
    assert p2.p2_medians(PAPER_EXAMPLE)[-1] == pytest.approx(4.440634, abs=1e-6)


def test_nulls_are_skipped():
    assert p2.p2_medians([float("nan"), 3.0, float("nan")])[1:] == [3.0, 3.0]


def test_spark_operator_matches_plain_estimator(spark):
    rows = [("paper", i, v) for i, v in enumerate(PAPER_EXAMPLE)]
    rows += [("short", i, v) for i, v in enumerate([11.0, 14.0, 17.0])]
    rows += [("long", i, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "series string, seq long, value double").repartition(3)
    got = {}
    for r in p2.approx_running_median(df, "value", "seq", by=["series"]).collect():
        got.setdefault(r.series, []).append((r.seq, r.approx_median))
    for series in ("paper", "short", "long"):
        values = [v for _, _, v in sorted((s, i, v) for s, i, v in rows if s == series)]
        assert [m for _, m in sorted(got[series])] == pytest.approx(p2.p2_medians(values))


def test_error_table_is_zero_for_short_series(spark):
    rows = [("short", i, float(v)) for i, v in enumerate([4, 1, 3, 2, 5])]
    rows += [("long", i, float((i * 13) % 29)) for i in range(200)]
    df = spark.createDataFrame(rows, "series string, seq long, value double")
    got = {r.series: r for r in p2.running_median_error(df, "value", "seq", ["series"]).collect()}
    assert got["short"].n == 5 and got["short"].max_abs_error == 0.0
    assert got["long"].n == 200
    assert got["long"].mean_abs_error <= got["long"].max_abs_error
    assert got["long"].final_abs_error <= got["long"].max_abs_error


def test_large_nullable_integer_keys_pass_through(spark):
    base = 1_400_000_000_000_000_000
    rows = [(k, i, float(i % 7)) for i in range(60) for k in (base + 1, None)]
    df = spark.createDataFrame(rows, "user_id long, seq long, value double")
    got = p2.approx_running_median(df, "value", "seq", by=["user_id"]).select("user_id").distinct().collect()
    assert {r.user_id for r in got} == {base + 1, None}


def test_estimates_and_their_errors_by_language(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    series = {}
    for r in feed.running_median_unique_words_by_lang(spark, folder).orderBy("seq").collect():
        series.setdefault(r.lang, []).append(r)
    estimates, errors = {}, {}
    for lang, rows in series.items():
        state = p2.P2Median()
        own = [state.add(float(r.n_unique)) for r in rows]
        estimates |= {(lang, r.seq): x for r, x in zip(rows, own)}
        off = [abs(x - r.median) for r, x in zip(rows, own)]
        errors[lang] = (len(off), pytest.approx(sum(off) / len(off)), pytest.approx(max(off)), pytest.approx(off[-1]))
    found = sketches.approx_running_median_unique_by_lang(spark, folder).collect()
    assert {(r.lang, r.seq): r.approx_median for r in found} == pytest.approx(estimates)
    assert {r.lang: tuple(r)[1:] for r in sketches.running_median_error_by_lang(spark, folder).collect()} == errors
