"""Jobs over numeric series (`metric_points`) and random self-check series.

A point is a distinct (series, seq) with a non-null value; copies of a row
count once. Order within a series is ascending seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import medians, p2
from wordtide.operators.median_windows import histogram_median_ranged, running_median_windowed
from wordtide.operators.running_quantiles import running_quantiles
from wordtide.sources.tables import arrivals, metric_points, read_table


def series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null points: series, seq, value."""
    return metric_points(read_table(spark, tables_dir, "metric_points").select("series", "seq", "value"))


def series_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per series and distinct value."""
    return medians.value_histogram(series_points(spark, tables_dir), "value", by=["series"]) \
        .select("series", "value", "n")


def series_histogram_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: points and their exact median, from the value histogram."""
    hist = series_value_histogram(spark, tables_dir)
    return histogram_median_ranged(hist, "value", "n", by=["series"], count_col="n")


def series_running_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of every prefix of each series.

    Series may hold continuous values, so each block gets only the earlier values
    that its medians can reach (see `median_windows`).
    """
    return running_median_windowed(series_points(spark, tables_dir), "value", "seq", by=["series"]) \
        .select("series", "seq", "value", "median")


def delivery_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival with a posting time: seq and its delivery lag in milliseconds."""
    feed = arrivals(read_table(spark, tables_dir, "tweets").select("seq", "created_at", "received_at"))
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1000.0
    return feed.where("created_at is not null").select("seq", lag.alias("lag_ms"))


def running_median_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each arrival with a posting time, in seq order: its delivery lag in
    milliseconds and the exact median of all lags so far."""
    return running_median_windowed(delivery_lags(spark, tables_dir), "lag_ms", "seq")


def running_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each arrival with a posting time: its delivery lag in milliseconds, and the
    estimated median, 95th and 99th percentile of all lags so far."""
    lags = delivery_lags(spark, tables_dir)
    return running_quantiles(lags, "lag_ms", "seq", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def series_binned_running_median(spark: SparkSession, tables_dir: str, width: float = 1.0) -> DataFrame:
    """Running median per series within width/2 of the exact one.

    Values are rounded to the nearest multiple of `width`. Rounding is monotone,
    so the median of rounded values is the rounded middle values' mean, off by
    at most width/2, while the histogram holds one row per occupied bin.
    """
    if not width > 0:
        raise ValueError("width must be > 0")
    pts = series_points(spark, tables_dir).withColumn(
        "_bin", F.floor(F.col("value") / F.lit(width) + F.lit(0.5)).cast("long"))
    out = medians.running_median(pts, "_bin", "seq", by=["series"], median_col="_m")
    return out.select("series", "seq", (F.col("_m") * F.lit(width)).alias("approx_median"))


def series_approx_running_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P-square median estimate after each point of each series."""
    return p2.approx_running_median(series_points(spark, tables_dir), "value", "seq", by=["series"]) \
        .select("series", "seq", "approx_median")


def series_running_median_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: how far the P-square estimate strays from the exact running median."""
    return p2.running_median_error(series_points(spark, tables_dir), "value", "seq", ["series"],
                                   exact_median=running_median_windowed) \
        .select("series", "n", "mean_abs_error", "max_abs_error", "final_abs_error")


# --- random self-check series ------------------------------------------------

def _unit_uniform(seed: int, *cols: Column | str, salt: int) -> Column:
    """A uniform draw in (0, 1] from a 64-bit hash of the seed, the point and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 53)) + F.lit(1)).cast("double") / F.lit(float(1 << 53))


def folded_normal_value(seed: int, *cols: Column | str) -> Column:
    """int(x) mod 70 + 1 for x normal with mean 1000 and deviation 200.

    Box-Muller on two hash-derived uniforms, so every point's draw depends only
    on the seed and its own key, never on partitioning.
    """
    u1 = _unit_uniform(seed, *cols, salt=1)
    u2 = _unit_uniform(seed, *cols, salt=2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    x = F.lit(1000.0) + F.lit(200.0) * z
    return (F.pmod(x.cast("long"), F.lit(70)) + F.lit(1)).cast("long")


def random_series(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One point per distinct (series, seq) of metric_points with a drawn value in 1..70."""
    keys = read_table(spark, tables_dir, "metric_points").select("series", "seq").distinct()
    return keys.withColumn("value", folded_normal_value(seed, "series", "seq"))


def random_series_running_median(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Exact running median of the random series."""
    return medians.running_median(random_series(spark, tables_dir, seed), "value", "seq", by=["series"]) \
        .select("series", "seq", "value", "median")


def random_series_approx_error(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Per random series: error of the P-square estimate against the exact running median."""
    return p2.running_median_error(random_series(spark, tables_dir, seed), "value", "seq", ["series"]) \
        .select("series", "n", "mean_abs_error", "max_abs_error", "final_abs_error")
