"""Exact running median whose per-block input stays bounded for any values.

`medians.running_median` sends every block the histogram of all earlier
blocks of its key: one row per earlier distinct value. That is small for
counts of words, but for a long series of continuous values it grows with
the series. The medians of a block of n rows, though, can only be prefix
values within about n ranks of the prefix median, so each block only needs
that window of the prefix, plus how many prefix values lie below it:

1. Rows are range-partitioned by (key, order) into blocks (as in
   `running_median`) and fixed with a reliable checkpoint. A key within one
   block needs no earlier values, so steps 2 to 4 leave it out.
2. Each key's values are cut into value ranges by boundaries taken from a
   small sample of the rows (bounded by the number of blocks); boundaries
   change balance only, never the result.
3. Rows are counted per (key, block, value range). Per key, a prefix sum of
   that small table gives, for every block, the value ranges its medians can
   reach and the exact number of earlier rows below them.
4. Every block sends the values of its rows in those ranges to each later
   block that asked for them (the request table has one row per block and is
   broadcast), aggregated to (value, count). Rows near a stable median serve
   many later blocks, but each block sends about its own size times the log
   of the number of blocks, so no task carries the whole key.
5. Each block walks its rows with a Fenwick tree over the window's values,
   offset by the count below the window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.operators.medians import _key_label, _running_medians, block_count, kept
from wordtide.session import ensure_checkpoint_dir

# Value ranges per block, and sampled rows per value range. The per-key count
# table has (blocks of the key) x (RANGES_PER_BLOCK x blocks of the key) cells;
# a block's window spans about 1.5 blocks of ranks plus two partial ranges.
RANGES_PER_BLOCK = 4
SAMPLES_PER_RANGE = 32


def _value_ranges(spark, rows: DataFrame, blocks: int, seed: int) -> dict[str, np.ndarray]:
    """Per key label, sorted value boundaries from a sample of bounded size."""
    total = rows.count()
    if total == 0:
        return {}
    fraction = min(1.0, RANGES_PER_BLOCK * SAMPLES_PER_RANGE * blocks / total)
    sample = (rows.where(F.col("_v").isNotNull()).select("_kl", "_v")
                  .sample(withReplacement=False, fraction=fraction, seed=seed).toPandas())
    cuts = {}
    for label, part in sample.groupby("_kl", sort=False):
        vals = np.sort(part["_v"].to_numpy(dtype=np.float64))
        cuts[label] = np.unique(vals[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
    return cuts


def _range_ids(label: str, values: np.ndarray, cuts: dict[str, np.ndarray]) -> np.ndarray:
    c = cuts.get(label)
    if c is None or len(c) == 0:
        return np.zeros(len(values), dtype=np.int64)
    return np.searchsorted(c, values, side="right").astype(np.int64)


def _count_kernel(cuts_b):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts = cuts_b.value
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for label, g in pdf.groupby("_kl", sort=False):
                vals = g["_v"].to_numpy(dtype=np.float64)
                ids = np.where(np.isnan(vals), -1, _range_ids(label, np.nan_to_num(vals), cuts))
                blocks = g["_block"].to_numpy()
                frame = pd.DataFrame({"_block": blocks, "_r": ids}).value_counts().reset_index()
                frame.columns = ["_block", "_r", "_c"]
                frame.insert(0, "_kl", label)
                parts.append(frame)
            yield pd.concat(parts, ignore_index=True)
    return run


def _request_kernel(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """Per key: for every block with earlier rows, the value ranges [lo, hi]
    its medians can reach and the number of earlier values below them."""
    label = key[0]
    blocks = np.sort(counts["_block"].unique())
    counts = counts[counts["_r"] >= 0]            # null values take no rank
    ranges = int(counts["_r"].max()) + 1 if len(counts) else 1
    grid = np.zeros((len(blocks), ranges), dtype=np.int64)
    bi = np.searchsorted(blocks, counts["_block"].to_numpy())
    np.add.at(grid, (bi, counts["_r"].to_numpy()), counts["_c"].to_numpy())
    prefix = np.zeros(ranges, dtype=np.int64)        # rows of earlier blocks, per range
    out = []
    for i, b in enumerate(blocks.tolist()):
        if i:
            prefix += grid[i - 1]
        p_total = int(prefix.sum())
        if p_total == 0:
            continue
        n_own = int(grid[i].sum())
        lo = max(1, (p_total + 1) // 2 - n_own)
        hi = min(p_total, (p_total + n_own) // 2 + 1)
        cum = np.cumsum(prefix)
        r_lo = int(np.searchsorted(cum, lo, side="left"))
        r_hi = int(np.searchsorted(cum, hi, side="left"))
        below = int(cum[r_lo - 1]) if r_lo > 0 else 0
        above = p_total - int(cum[r_hi])
        out.append((label, b, r_lo, r_hi, below, above))
    return pd.DataFrame(out, columns=["_kl", "_block", "_rlo", "_rhi", "_below", "_above"])


def _delivery_kernel(cuts_b, requests_b):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts, requests = cuts_b.value, requests_b.value
        for pdf in batches:
            pdf = pdf[pdf["_v"].notna()]
            parts = []
            for label, g in pdf.groupby("_kl", sort=False):
                wanted = requests.get(label)
                if wanted is None:
                    continue
                vals = g["_v"].to_numpy(dtype=np.float64)
                ids = _range_ids(label, vals, cuts)
                order = np.argsort(ids, kind="stable")
                ids, vals = ids[order], vals[order]
                own = g["_block"].to_numpy()[order]
                for src in np.unique(own).tolist():
                    mask = own == src
                    s_ids, s_vals = ids[mask], vals[mask]
                    targets = wanted[wanted[:, 0] > src]
                    for target, r_lo, r_hi in targets.tolist():
                        a = np.searchsorted(s_ids, r_lo, side="left")
                        z = np.searchsorted(s_ids, r_hi, side="right")
                        if z > a:
                            v, c = np.unique(s_vals[a:z], return_counts=True)
                            parts.append(pd.DataFrame({"_kl": label, "_pb": int(target), "_v": v, "_p": c,
                                                       "_side": 0}))
            if parts:
                yield pd.concat(parts, ignore_index=True)
    return run


def _walk_kernel(order: list[str], value: str, median_col: str):
    def run(rows: pd.DataFrame, window: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns=["_block", "_v"])
        if rows.empty:
            return rows.drop(columns=["_kl"]).assign(**{median_col: pd.Series(dtype="float64")})
        rows = rows.sort_values(["_kl", *order], kind="stable").reset_index(drop=True)
        below, above, values = {}, {}, {}
        for label, part in window.groupby("_kl", sort=False):
            side = part["_side"].to_numpy()
            below[label] = int(part.loc[side < 0, "_p"].sum())
            above[label] = int(part.loc[side > 0, "_p"].sum())
            rest = part.loc[side == 0]
            values[label] = (rest["_v"].to_numpy(dtype=np.float64), rest["_p"].to_numpy(dtype=np.int64))
        vals = pd.to_numeric(rows[value], errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.empty(len(rows))
        labels = rows["_kl"].to_numpy()
        bounds = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(rows)]])
        empty = (np.empty(0), np.empty(0, dtype=np.int64))
        for a, b in zip(starts.tolist(), ends.tolist()):
            pv, pc = values.get(labels[a], empty)
            out[a:b] = _running_medians(vals[a:b], pv, pc, below=below.get(labels[a], 0),
                                        above=above.get(labels[a], 0))
        return rows.drop(columns=["_kl"]).assign(**{median_col: out})
    return run


def running_median_windowed(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                            median_col: str = "median", blocks: int | None = None,
                            seed: int = 17) -> DataFrame:
    """Same result as `medians.running_median` (without a prior histogram),
    with each block's input bounded by a few block sizes whatever the number
    of distinct values. Values are compared as doubles."""
    spark = df.sparkSession
    keys = list(by)
    ensure_checkpoint_dir(spark)
    with kept(df) as source:                                 # counted, sampled, then moved
        blocks = blocks or block_count(source)
        blocked = (source.repartitionByRange(blocks, *keys, order)
                         .withColumn("_block", F.spark_partition_id())
                         .withColumn("_kl", _key_label(keys))
                         .withColumn("_v", F.when(~F.isnan(value), F.col(value)).cast("double"))
                         .checkpoint(eager=True))
    sc = spark.sparkContext
    # A key within one block has no earlier blocks. The others are fewer than the blocks.
    spanning = blocked.groupBy("_kl").agg(F.min("_block").alias("first"), F.max("_block").alias("last")).where("first < last")
    slim = blocked.select("_kl", "_block", "_v").where(F.col("_kl").isin([r["_kl"] for r in spanning.select("_kl").collect()]))
    cuts_b = sc.broadcast(_value_ranges(spark, slim, blocks, seed))

    counts = (slim.mapInPandas(_count_kernel(cuts_b), "_kl string, _block int, _r long, _c long")
                  .groupBy("_kl", "_block", "_r").agg(F.sum("_c").alias("_c")))
    requests = (counts.groupBy("_kl")
                      .applyInPandas(_request_kernel,
                                     "_kl string, _block int, _rlo long, _rhi long, _below long, _above long"))
    # One request per block that has earlier rows of its key: bounded by the block count.
    req = requests.toPandas()
    requests = spark.createDataFrame(req, requests.schema)
    by_key = {label: part[["_block", "_rlo", "_rhi"]].to_numpy(dtype=np.int64)
              for label, part in req.groupby("_kl", sort=False)}
    requests_b = sc.broadcast(by_key)

    delivered = (slim.mapInPandas(_delivery_kernel(cuts_b, requests_b),
                                  "_kl string, _pb int, _v double, _p long, _side int")
                     .groupBy("_kl", "_pb", "_v", "_side").agg(F.sum("_p").alias("_p")))
    # Counts of earlier values below and above each block's window, as marker rows.
    outside = requests.select("_kl", F.col("_block").alias("_pb"), F.lit(None).cast("double").alias("_v"),
                              F.explode(F.array(F.struct(F.lit(-1).alias("s"), F.col("_below").alias("p")),
                                                F.struct(F.lit(1).alias("s"), F.col("_above").alias("p"))))
                               .alias("_m"))
    outside = outside.select("_kl", "_pb", "_v", F.col("_m.s").alias("_side"), F.col("_m.p").alias("_p"))
    window = delivered.unionByName(outside)

    # Integer columns besides the order and the value travel as decimals, so a
    # null cannot turn them into float64 inside pandas.
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    exact_ints = {f.name: f.dataType for f in df.schema.fields
                  if isinstance(f.dataType, integral) and f.name not in (order, value)}
    rows = blocked.select(*[F.col(c).cast("decimal(20,0)").alias(c) if c in exact_ints else F.col(c)
                            for c in blocked.columns])
    out_schema = T.StructType([T.StructField(f.name, T.DecimalType(20, 0) if f.name in exact_ints else f.dataType,
                                             f.nullable)
                               for f in df.schema.fields if f.name != median_col]
                              + [T.StructField(median_col, T.DoubleType(), True)])
    out = (rows.groupBy("_block")
               .cogroup(window.groupBy("_pb"))
               .applyInPandas(_walk_kernel([order], value, median_col), schema=out_schema))
    if exact_ints:
        out = out.select(*[F.col(c).cast(exact_ints[c]).alias(c) if c in exact_ints else F.col(c)
                           for c in out.columns])
    return out


# --- median of a histogram, in value ranges ---------------------------------

def histogram_median_ranged(hist: DataFrame, value: str, n: str = "n", by: Sequence[str] = (),
                            median_col: str = "median", count_col: str | None = None,
                            blocks: int | None = None) -> DataFrame:
    """Exact median of each group's histogram without holding a group's
    distinct values in one place: the histogram is range-partitioned by
    (group, value), the one or two partitions holding a group's middle ranks
    are found from the partitions' weights, and only their values are ranked."""
    spark = hist.sparkSession
    keys = list(by)
    if blocks is None:
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    source = (hist.where(F.col(value).isNotNull() & (F.col(n) > 0))
                  .select(*keys, _key_label(keys).alias("_kl"), F.col(value).cast("double").alias("_v"),
                          F.col(n).cast("long").alias("_n"))
                  .persist(StorageLevel.MEMORY_AND_DISK))    # sampled, then moved
    try:
        h = (source.repartitionByRange(blocks, "_kl", "_v")
                   .withColumn("_r", F.spark_partition_id())
                   .checkpoint(eager=True))
    finally:
        source.unpersist()
    group = Window.partitionBy("_kl")
    earlier = group.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    weights = (h.groupBy("_kl", "_r").agg(F.sum("_n").alias("_w"))
                .select("_kl", "_r", "_w", F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_before"),
                        F.sum("_w").over(group).alias("_total"))
                .withColumns({"_lo": F.expr("(_total + 1) div 2"), "_hi": F.expr("_total div 2 + 1")}))
    middle = weights.where("_before < _hi and _before + _w >= _lo").drop("_w")
    so_far = Window.partitionBy("_kl", "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = h.join(middle, ["_kl", "_r"]).withColumn("_rank", F.col("_before") + F.sum("_n").over(so_far))
    at = lambda rank: F.min(F.when(F.col("_rank") >= F.col(rank), F.col("_v")))
    out = ranked.groupBy("_kl", *keys).agg(F.max("_total").alias(count_col or "_total"),
                                           ((at("_lo") + at("_hi")) / 2).alias(median_col))
    return out.select(*keys, *([count_col] if count_col else []), median_col)
