"""Exact medians over the latest rows only.

Every row is an arrival and later a departure. Arrivals and departures together form one
sequence of events, which is range-partitioned into blocks of equal size, so a burst of
rows that leave at once is spread like a burst that arrives. Each block starts from the
value counts of all events before it and keeps a tree of counts that rows enter and leave.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.medians import _key_label, block_count
from wordtide.operators.ordering import running_value
from wordtide.session import ensure_checkpoint_dir

BEFORE, ARRIVAL, AFTER = 0, 1, 2             # order of the events that share a place
FIRST = -2**63                               # departures come before any arrival at the same place


def values_at_ranks(values: np.ndarray, changes: np.ndarray, asked: np.ndarray, universe: np.ndarray, counts: np.ndarray,
                    ranks: Callable[[int], Sequence[int]]) -> np.ndarray:
    """After each event that asks for them, the values at `ranks` of the number of values there
    are (NaN without any), by a Fenwick tree over the distinct values `universe`.

    Each event adds `changes` copies of its value; `counts` copies were there before. NaN is no value.
    """
    size = len(universe)
    tree = [0, *counts.tolist()]
    for i in range(1, size + 1):
        if (up := i + (i & -i)) <= size:
            tree[up] += tree[i]
    total, top, known = int(counts.sum()), 1 << max(size.bit_length() - 1, 0), universe.tolist()

    def at_rank(rank: int) -> float:
        place, step = 0, top
        while step:
            if place + step <= size and tree[place + step] < rank:
                place += step
                rank -= tree[place]
            step >>= 1
        return known[place]

    out = np.full((len(values), len(ranks(1))), np.nan)
    places = np.searchsorted(universe, values) + 1
    for event, (place, change, ask, missing) in enumerate(zip(places.tolist(), changes.tolist(), asked.tolist(), np.isnan(values).tolist())):
        if not missing:
            total += change
            while place <= size:
                tree[place] += change
                place += place & -place
        if ask and total:
            out[event] = [at_rank(rank) for rank in ranks(total)]
    return out


def _block_medians(events: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    events = events.sort_values(["_key", "_at", "_order", "_kind"], kind="stable")
    before = {key: (part["_known"].to_numpy(float), part["_count"].to_numpy(np.int64)) for key, part in earlier.groupby("_of")}
    out = []
    for key, own in events.groupby("_key", sort=False):
        values = own["_value"].to_numpy(float)
        known, counts = before.get(key, (np.empty(0), np.empty(0, np.int64)))
        universe = np.unique(np.concatenate([known, values[~np.isnan(values)]]))
        start = np.zeros(len(universe), np.int64)
        np.add.at(start, np.searchsorted(universe, known), counts)
        asked = own["_kind"].to_numpy() == ARRIVAL
        middle = values_at_ranks(values, own["_change"].to_numpy(np.int64), asked, universe, start, lambda n: ((n + 1) // 2, n // 2 + 1))
        out.append(pd.DataFrame({"_key": key, "_order": own["_order"].to_numpy()[asked], "_median": middle[asked].mean(axis=1)}))
    return pd.concat(out) if out else pd.DataFrame({"_key": [], "_order": [], "_median": []})


def _events(rows: DataFrame, span: int) -> DataFrame:
    """Arrivals, departures and, for rows that arrive late, what must return for a moment.

    A row leaves when the highest `_along` so far is `span` past its own. A late row looks
    further back than that: rows that have left but lie in its reach come back before it
    and leave again after it.
    """
    clocked = running_value(rows, "_along", ["_order"], ["_key"], "_clock", highest=True)
    event = lambda at, order, kind, change: [F.col("_key"), at.alias("_at"), order.alias("_order"), F.lit(kind).alias("_kind"),
                                             F.col("_value"), F.lit(change).alias("_change")]
    clock, order, leaves = F.col("_clock"), F.col("_order"), F.col("_along") + span
    found = (clocked.select(*event(clock, order, ARRIVAL, 1))
             .union(clocked.where(leaves > clock).select(*event(leaves, F.lit(FIRST), BEFORE, -1)))
             .union(clocked.where(leaves <= clock).select(*event(clock, order, AFTER, -1))))
    late = clocked.where("_along < _clock")
    if late.isEmpty():
        return found
    slot = lambda c: F.floor(c / span).cast("long")
    reach = late.select(F.col("_key").alias("_k"), F.col("_order").alias("_o"), F.col("_clock").alias("_c"), F.col("_along").alias("_a"),
                        F.explode(F.sequence(slot(F.col("_along") - span), slot(F.col("_clock") - span))).alias("_slot"))
    again = clocked.withColumn("_own_slot", slot(F.col("_along"))).join(
        reach, (F.col("_key") == F.col("_k")) & (F.col("_own_slot") == F.col("_slot")) & (F.col("_order") < F.col("_o"))
        & (F.col("_along") > F.col("_a") - span) & (F.col("_along") <= F.col("_c") - span))
    return (found.union(again.select(*event(F.col("_c"), F.col("_o"), BEFORE, 1)))
            .union(again.select(*event(F.col("_c"), F.col("_o"), AFTER, -1))))


def rolling_median(df: DataFrame, value: str, order: str, along: str, span: int, by: Sequence[str] = (),
                   median_col: str = "median", blocks: int | None = None) -> DataFrame:
    """(*by, `order`, `median_col`) for every row of `df`: the exact median of `value` over the
    rows of its group that came no later in `order` and whose `along` is above its own minus `span`.

    `order` is a whole number, unique in its group; `along` is a whole number that normally
    rises with it, such as a position or a time in microseconds. Rows that arrive late are
    handled exactly, at a cost that grows with how far back they reach. Null values are
    skipped (the median is null while there is no other). Values should be few different
    ones, such as counts: each block receives one row for each that came before.
    `blocks` changes balance only, never the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(_key_label(by).alias("_key"), F.col(order).cast("long").alias("_order"),
                     F.col(along).cast("long").alias("_along"), F.col(value).cast("double").alias("_value"))
    events = _events(rows, span).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocked = (events.repartitionByRange(blocks or block_count(events), "_key", "_at", "_order", "_kind")
                   .withColumn("_block", F.spark_partition_id()).checkpoint(eager=True))
    finally:
        events.unpersist()

    counts = blocked.where("_value is not null").groupBy("_key", "_block", "_value").agg(F.sum("_change").alias("_n"))
    last = blocked.groupBy("_key").agg(F.max("_block").alias("_last"))
    carried = (counts.groupBy("_key", "_value").agg(F.min("_block").alias("_from")).join(last, "_key").where("_from < _last")
               .select("_key", F.explode(F.sequence(F.col("_from") + 1, F.col("_last"))).alias("_block"), "_value", F.lit(0).cast("long").alias("_n")))
    earlier = Window.partitionBy("_key", "_value").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = (counts.union(carried).groupBy("_key", "_block", "_value").agg(F.sum("_n").alias("_n"))
             .withColumn("_n", F.sum("_n").over(earlier)).where("_n <> 0")
             .select(F.col("_key").alias("_of"), F.col("_block").alias("_to"), F.col("_value").alias("_known"), F.col("_n").alias("_count")))
    medians = (blocked.groupBy("_block").cogroup(prior.groupBy("_to"))
               .applyInPandas(lambda own, before: _block_medians(own, before), "_key string, _order long, _median double"))
    if not by:
        return medians.select(F.col("_order").alias(order), F.when(~F.isnan("_median"), F.col("_median")).alias(median_col))
    keys = df.select(_key_label(by).alias("_key"), *by).distinct()
    return medians.join(keys, "_key").select(*by, F.col("_order").alias(order), F.when(~F.isnan("_median"), F.col("_median")).alias(median_col))
