"""P-square running median estimate (Jain and Chlamtac, CACM 28(10), 1985).

Five markers track the minimum, the quartiles, the median and the maximum of
a series; each new value moves them with a piecewise-parabolic step, so state
per series is constant in size. The estimate depends on the order of values,
and states cannot be merged, so the work is split across series only:

    repartition by series -> sort within partitions by (series, order) -> mapInPandas

Rows stream through the function in Arrow batches, and the sort spills to
disk, so even a very long series runs in bounded memory; it does run in one
task, as a sequential estimator must.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Desired-position increments of the five markers for the median (p = 0.5).
_DN = (0.0, 0.25, 0.5, 0.75, 1.0)


class P2Median:
    """State of one series: the first five values, then five markers."""

    __slots__ = ("first", "q", "n", "want")

    def __init__(self) -> None:
        self.first: list[float] = []
        self.q: list[float] = []
        self.n: list[int] = []
        self.want: list[float] = []

    def add(self, x: float) -> float:
        """Add a value and return the current estimate."""
        if len(self.first) < 5:
            self.first.append(x)
            s = sorted(self.first)
            k = len(s)
            if k == 5:
                self.q = s
                self.n = [1, 2, 3, 4, 5]
                self.want = [1.0, 2.0, 3.0, 4.0, 5.0]
            return s[k // 2] if k % 2 else (s[k // 2 - 1] + s[k // 2]) / 2
        q, n = self.q, self.n
        if x < q[0]:
            q[0] = x
            k = 0
        elif x < q[1]:
            k = 0
        elif x < q[2]:
            k = 1
        elif x < q[3]:
            k = 2
        elif x <= q[4]:
            k = 3
        else:
            q[4] = x
            k = 3
        for i in range(k + 1, 5):
            n[i] += 1
        want = self.want
        for i in range(5):
            want[i] += _DN[i]
        for i in (1, 2, 3):
            d = want[i] - n[i]
            if (d >= 1 and n[i + 1] - n[i] > 1) or (d <= -1 and n[i - 1] - n[i] < -1):
                s = 1 if d > 0 else -1
                qp = q[i] + s / (n[i + 1] - n[i - 1]) * (
                    (n[i] - n[i - 1] + s) * (q[i + 1] - q[i]) / (n[i + 1] - n[i])
                    + (n[i + 1] - n[i] - s) * (q[i] - q[i - 1]) / (n[i] - n[i - 1]))
                if not (q[i - 1] < qp < q[i + 1]):
                    qp = q[i] + s * (q[i + s] - q[i]) / (n[i + s] - n[i])
                q[i] = qp
                n[i] += s
        return q[2]


def p2_medians(values: Sequence[float]) -> list[float]:
    """The estimate after each value of one series (NaN values are skipped and
    repeat the previous estimate)."""
    state, out, last = P2Median(), [], math.nan
    for x in values:
        if x == x:
            last = state.add(float(x))
        out.append(last)
    return out


def _series_kernel(keys: list[str], value: str, out_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            key_vals = list(zip(*(pdf[k].tolist() for k in keys))) if keys else [()] * len(pdf)
            vals = pd.to_numeric(pdf[value], errors="coerce").astype("float64").tolist()
            est, last = [], math.nan
            for kv, x in zip(key_vals, vals):
                if kv != current:
                    current, state, last = kv, P2Median(), math.nan
                if x == x:
                    last = state.add(x)
                est.append(last)
            yield pdf.assign(**{out_col: est})
    return run


def approx_running_median(df: DataFrame, value: str, order: str, by: Sequence[str],
                          out_col: str = "approx_median") -> DataFrame:
    """`df` plus `out_col`: the P-square median estimate of `value` after each
    row, per `by` group in ascending `order`.

    The first five estimates of a group are exact medians; null values are
    skipped. Values are used in their own units, unscaled and unrounded.
    """
    keys = list(by)
    if not keys:
        raise ValueError("the estimate is sequential per series; give the grouping columns in `by`")
    # Integer columns besides the order and the value only pass through pandas,
    # where a null would turn them into float64; they travel as decimals.
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    carried = {f.name: f.dataType for f in df.schema.fields
               if isinstance(f.dataType, integral) and f.name not in (order, value, out_col)}
    rows = df.select(*[F.col(c).cast("decimal(20,0)").alias(c) if c in carried else F.col(c)
                       for c in df.columns if c != out_col])
    schema = T.StructType(list(rows.schema.fields) + [T.StructField(out_col, T.DoubleType(), True)])
    out = (rows.repartition(*keys)
               .sortWithinPartitions(*keys, order)
               .mapInPandas(_series_kernel(keys, value, out_col), schema=schema))
    if carried:
        out = out.select(*[F.col(c).cast(carried[c]).alias(c) if c in carried else F.col(c) for c in out.columns])
    return out


def estimate_errors(df: DataFrame, by: Sequence[str], order: str, approx: str = "approx_median",
                    exact: str = "median") -> DataFrame:
    """Per group: n, mean, max and final absolute error of `approx` against `exact`."""
    err = F.abs(F.col(approx) - F.col(exact))
    return (df.withColumn("_err", err)
              .groupBy(*by)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.avg("_err").alias("mean_abs_error"),
                   F.max("_err").alias("max_abs_error"),
                   F.max_by("_err", order).alias("final_abs_error")))


def running_median_error(df: DataFrame, value: str, order: str, by: Sequence[str],
                         exact_median=None) -> DataFrame:
    """Per group: n, mean, max and final absolute error of the P-square
    estimate against the exact running median of `value`.

    The exact medians ride along as a column through the estimator, so the two
    series are compared without a join. `exact_median` picks the exact
    operator (default `medians.running_median`).
    """
    from wordtide.operators.medians import running_median

    exact = (exact_median or running_median)(df, value, order, by=by)
    return estimate_errors(approx_running_median(exact, value, order, by), list(by), order)
