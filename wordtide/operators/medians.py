"""Exact medians: value histograms, medians of histograms and running medians.

Median of N values: the mean of the values at 1-based ranks (N+1) div 2 and
N div 2 + 1 in ascending order. Zero and negative values are ordinary values;
null values are ignored.

The running median is the hard part. A window ordered over a whole key puts
every row of that key in one task, which does not survive a key that holds a
third of the data. Medians do not merge, but histograms do, so the prefix of
every row is split into "earlier blocks" (a histogram) and "earlier rows of
the same block" (walked in order):

1. Range-partition the rows by (keys, order). Each partition is a block: a
   contiguous slice of one or more keys' order. A hot key spans many blocks.
2. Count rows per (keys, block, value).
3. Carry every value's count forward to the later blocks of its key and sum it
   over the earlier blocks (a window over the small histogram), giving each
   block the histogram of everything before it.
4. Cogroup each block with those histograms and walk each key's rows in
   order, keeping a Fenwick tree of value counts to read off the two middle
   ranks. A block is one partition's rows, so memory per group is bounded
   and many small keys cost one group, not one each.

The histogram holds one row per block and distinct value, so it suits
integer-like values (word counts); for continuous values bin them first
(`binned_running_median`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.session import ensure_checkpoint_dir

ROWS_PER_BLOCK = 500_000                     # what one task of a running median holds


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = (), n_col: str = "n") -> DataFrame:
    """Rows per distinct non-null `value` (within groups `by`): `n`.

    Values compare numerically, so 0.0 and -0.0 are one value.
    """
    v = F.col(value)
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return (df.where(F.col(value).isNotNull())
              .select(*by, v.alias(value))
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias(n_col)))


def histogram_median(hist: DataFrame, value: str, n: str = "n", by: Sequence[str] = (),
                     median_col: str = "median", count_col: str | None = None) -> DataFrame:
    """Exact median of each group's values from its histogram (`value`, count `n`).

    `percentile` with a frequency column interpolates half-way between the
    two middle ranks, which is the median defined above. Histograms of parts
    of a group may be passed unmerged: equal values simply add up.
    """
    aggs = [F.percentile(F.col(value).cast("double"), F.lit(0.5), F.col(n)).alias(median_col)]
    if count_col:
        aggs.insert(0, F.sum(n).cast("long").alias(count_col))
    if not by:
        return hist.agg(*aggs)
    return hist.groupBy(*by).agg(*aggs)


# ---------------------------------------------------------------------------
# Running median
# ---------------------------------------------------------------------------

def _running_medians(values: np.ndarray, prior_values: np.ndarray, prior_counts: np.ndarray,
                     below: int = 0, above: int = 0) -> np.ndarray:
    """Median after each element of `values` (NaN = null, skipped), starting
    from a multiset given as a histogram. Fenwick tree over the distinct values.

    `below` and `above` count further earlier values, all smaller (larger)
    than every earlier value given; the caller guarantees no median falls
    among them.
    """
    present = ~np.isnan(values)
    universe = np.unique(np.concatenate([prior_values, values[present]]))
    size = len(universe)
    out = np.full(len(values), np.nan)
    if size == 0:
        return out
    base = np.zeros(size + 1, dtype=np.int64)
    if len(prior_values):
        np.add.at(base, np.searchsorted(universe, prior_values) + 1, prior_counts.astype(np.int64))
    total = int(base.sum()) + below + above
    # Linear-time Fenwick construction from the base counts.
    tree = base.tolist()
    for i in range(1, size + 1):
        j = i + (i & -i)
        if j <= size:
            tree[j] += tree[i]
    top = 1 << (size.bit_length() - 1)
    idx = (np.searchsorted(universe, np.where(present, values, universe[0])) + 1).tolist()
    uni = universe.tolist()
    pres = present.tolist()

    def kth(k: int) -> float:
        k -= below
        if k < 1 or k > tree_total[0]:
            raise ValueError("a median fell outside the window of earlier values")
        pos, step = 0, top
        while step:
            nxt = pos + step
            if nxt <= size and tree[nxt] < k:
                pos = nxt
                k -= tree[nxt]
            step >>= 1
        return uni[pos]

    tree_total = [int(base.sum())]
    res = out.tolist()
    for r in range(len(values)):
        if pres[r]:
            i = idx[r]
            while i <= size:
                tree[i] += 1
                i += i & -i
            total += 1
            tree_total[0] += 1
        if total:
            a = kth((total + 1) // 2)
            b = a if total % 2 else kth(total // 2 + 1)
            res[r] = (a + b) / 2 + 0.0
    return np.asarray(res, dtype=np.float64)


def _key_label(cols: Sequence[str]):
    """One string per group of key values, equal exactly when the keys are
    equal (nulls included), built in Spark so both cogroup sides agree."""
    if not cols:
        return F.lit("")
    return F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))


def _block_kernel(order: list[str], value: str, median_col: str):
    """Running medians of one block: rows of one or more keys, each key's rows
    contiguous, plus the histogram of each key's earlier blocks."""

    def run(rows: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns=["_block"])
        if rows.empty:
            return rows.drop(columns=["_kl"]).assign(**{median_col: pd.Series(dtype="float64")})
        rows = rows.sort_values(["_kl", *order], kind="stable").reset_index(drop=True)
        priors = {}
        for label, part in prior.groupby("_kl", sort=False):
            priors[label] = (part["_v"].to_numpy(dtype=np.float64), part["_p"].to_numpy(dtype=np.int64))
        vals = pd.to_numeric(rows[value], errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.empty(len(rows))
        labels = rows["_kl"].to_numpy()
        bounds = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(rows)]])
        empty = (np.empty(0), np.empty(0, dtype=np.int64))
        for a, b in zip(starts.tolist(), ends.tolist()):
            pv, pc = priors.get(labels[a], empty)
            out[a:b] = _running_medians(vals[a:b], pv, pc)
        return rows.drop(columns=["_kl"]).assign(**{median_col: out})
    return run


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """`df`, persisted for the length of a step. Rows that the caller has persisted stay so afterwards."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def block_count(rows: DataFrame) -> int:
    """Blocks for a running median over `rows`: enough to keep each near
    ROWS_PER_BLOCK rows, and at least one for each shuffle partition."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // ROWS_PER_BLOCK))


def running_median(df: DataFrame, value: str, order: str | Sequence[str], by: Sequence[str] = (),
                   median_col: str = "median", blocks: int | None = None,
                   prior: DataFrame | None = None, partitioned: bool = False) -> DataFrame:
    """`df` plus `median_col`: the exact median of `value` over all rows of the
    same `by` group whose `order` is at most this row's.

    `order` (a column, or several compared left to right) must be non-null
    and unique within a group. Rows with a null value
    get the median of the non-null values before them (null if none).

    `prior` optionally holds earlier values as a histogram with columns
    (*by, `value`, `n`); they count as coming before every row, so a published
    histogram can be continued without rereading the rows behind it.

    `blocks` is the number of range partitions (default: see `block_count`); it
    changes balance and memory per task, never the result.
    With `partitioned=True` the caller has already range-partitioned `df` by
    (*by, order), and that partitioning is used as the blocks.
    """
    spark = df.sparkSession
    keys = list(by)
    orders = [order] if isinstance(order, str) else list(order)
    # The rows are read three times below (histogram, carried values, the
    # walk). They are fixed once in a reliable checkpoint: the input is
    # computed once, and the blocks stay the same even if an executor is lost
    # (range boundaries come from sampling, which depends on input order).
    ensure_checkpoint_dir(spark)
    if partitioned:
        blocked = df.withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)
    else:
        # Range partitioning first samples its input with a job of its own;
        # keeping the input for the length of that step computes it once.
        with kept(df) as source:
            blocked = (source.repartitionByRange(blocks or block_count(source), *keys, *orders)
                             .withColumn("_block", F.spark_partition_id())
                             .checkpoint(eager=True))

    # NaN is no value, like null. Rows without a value count nothing here, but a
    # block that has only such rows still needs the values before it.
    number = F.col(value).cast("double")
    hist = (blocked.select(*keys, "_block", F.when(~F.isnan(number), number).alias("_v"))
                   .groupBy(*keys, "_block", "_v").agg(F.count("_v").alias("_c")))
    if prior is not None:
        # A prior histogram sits in block -1, before every real block.
        hist = hist.unionByName(
            prior.where(F.col(value).isNotNull())
                 .select(*keys, F.lit(-1).alias("_block"), F.col(value).cast("double").alias("_v"),
                         F.col("n").cast("long").alias("_c")))

    # Every value is carried to all later blocks of its key, then its counts in
    # strictly earlier blocks are summed. Only keys that span several blocks
    # (or have a prior) produce rows here.
    per_value = (hist.groupBy(*keys, "_v")
                     .agg(F.min("_block").alias("_b0"), F.max("_block").alias("_bmax")))
    key_w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    per_value = per_value.withColumn("_b1", F.max("_bmax").over(key_w)).where("_v is not null and _b0 < _b1")
    carried = per_value.select(*keys, "_v", F.explode(F.sequence(F.col("_b0") + 1, F.col("_b1"))).alias("_block"),
                               F.lit(0).cast("long").alias("_c"))
    grid = (hist.where("_v is not null").unionByName(carried)
                .groupBy(*keys, "_v", "_block").agg(F.sum("_c").alias("_c")))
    prefix_w = (Window.partitionBy(*keys, "_v").orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    prefix = (grid.withColumn("_p", F.sum("_c").over(prefix_w))
                  .where((F.col("_p") > 0) & (F.col("_block") >= 0))
                  .select(*keys, "_block", "_v", "_p"))

    # Integer columns other than the order and the value only pass through
    # pandas; a null would turn them into float64 and round values above 2**53,
    # so they travel as decimals and are cast back afterwards.
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    exact_ints = {f.name: f.dataType for f in df.schema.fields
               if isinstance(f.dataType, integral) and f.name not in orders and f.name != value}
    rows = blocked.withColumn("_kl", _key_label(keys)).select(
        *[F.col(c).cast("decimal(20,0)").alias(c) if c in exact_ints else F.col(c) for c in blocked.columns], "_kl")
    out_schema = T.StructType([T.StructField(f.name, T.DecimalType(20, 0) if f.name in exact_ints else f.dataType,
                                             f.nullable)
                               for f in df.schema.fields if f.name != median_col]
                              + [T.StructField(median_col, T.DoubleType(), True)])
    # Both sides share a lineage, so the histogram side gets fresh column
    # names. Groups are whole blocks: a block holds at most one partition's
    # rows, however many keys it covers; inside, keys are matched by label.
    prefix = prefix.select(_key_label(keys).alias("_kl"), F.col("_block").alias("_pb"), "_v", "_p")
    out = (rows.groupBy("_block")
               .cogroup(prefix.groupBy("_pb"))
               .applyInPandas(_block_kernel(orders, value, median_col), schema=out_schema))
    if exact_ints:
        out = out.select(*[F.col(c).cast(exact_ints[c]).alias(c) if c in exact_ints else F.col(c) for c in out.columns])
    return out


def running_median_unique_words(df: DataFrame, text: str = "text", order: str = "seq",
                                by: Sequence[str] = (), legacy: bool = False) -> DataFrame:
    """`df` plus `n_unique` (distinct words of `text`) and `median`: the exact
    median of `n_unique` over all rows of the same `by` group up to this one."""
    from wordtide.operators.words import with_unique_count

    return running_median(with_unique_count(df, text, legacy=legacy), "n_unique", order, by=by)
