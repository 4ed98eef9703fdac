"""Running quantiles of long series, estimated within a stated error by parallel blocks.

Rows are range-partitioned by series and order. Each block is summed up in a KLL sketch
(Karnin, Lang and Liberty, 2016); sketches merge, so every block starts from one sketch of
all blocks before it and adds its own rows exactly, one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.medians import _key_label, block_count
from wordtide.operators.rolling_medians import values_at_ranks
from wordtide.session import ensure_checkpoint_dir

SKETCH_SIZE = 1600                           # a rank error of about 0.2% of the values behind it
POINTS = 400                                 # values that stand for a sketch; they add 1/800 to the error


def _block_quantiles(quantiles: Sequence[float]):
    def run(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        before = {r["_of"]: (np.array(r["_points"], float), r["_count"]) for r in earlier.to_dict("records")}
        out = []
        for key, own in rows.sort_values(["_key", "_order"]).groupby("_key", sort=False):
            values = own["_value"].to_numpy(float)
            points, n = before.get(key, (np.empty(0), 0))
            universe = np.unique(np.concatenate([points, values[~np.isnan(values)]]))
            counts = np.zeros(len(universe), np.int64)
            np.add.at(counts, np.searchsorted(universe, points), np.diff(np.arange(len(points) + 1) * n // max(len(points), 1)))
            ones = np.ones(len(values), np.int64)
            found = values_at_ranks(values, ones, ones, universe, counts, lambda n: [max(1, ceil(p * n)) for p in quantiles])
            out.append(pd.DataFrame({"_key": key, "_order": own["_order"], "_value": values, "_found": list(found)}))
        return pd.concat(out) if out else pd.DataFrame({"_key": [], "_order": [], "_value": [], "_found": []})
    return run


def running_quantiles(df: DataFrame, value: str, order: str, quantiles: dict[str, float], by: Sequence[str] = (),
                      blocks: int | None = None) -> DataFrame:
    """(*by, `order`, `value`) of every row, and for each name in `quantiles` an estimate of that
    quantile of `value` over the rows of the same group up to this one.

    An estimate is a value that occurs among them, and its rank is within 1% of their number
    (far within, as a rule); the first rows of a series, up to a block, are exact. `order` is
    a whole number, unique in its group. Null and NaN are no values: such a row gets the
    estimates of the values before it, null without any. `blocks` changes balance only.
    """
    ensure_checkpoint_dir(df.sparkSession)
    number = F.col(value).cast("double")
    rows = df.select(_key_label(by).alias("_key"), F.col(order).cast("long").alias("_order"),
                     F.when(~F.isnan(number), number).alias("_value")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocked = (rows.repartitionByRange(blocks or block_count(rows), "_key", "_order")
                   .withColumn("_block", F.spark_partition_id()).checkpoint(eager=True))
    finally:
        rows.unpersist()
    # A block without values has no sketch, but asks for the one before it.
    sketches = blocked.groupBy("_key", "_block").agg(F.kll_sketch_agg_double("_value", SKETCH_SIZE).alias("_sketch"))
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    middles = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    earlier = (sketches.select(F.col("_key").alias("_of"), F.col("_block").alias("_to"), F.kll_merge_agg_double("_sketch").over(before).alias("_all"))
               .withColumn("_count", F.kll_sketch_get_n_double("_all")).where("_count > 0")
               .select("_of", "_to", "_count", F.kll_sketch_get_quantile_double("_all", middles).alias("_points")))
    found = (blocked.groupBy("_block").cogroup(earlier.groupBy("_to"))
             .applyInPandas(_block_quantiles(list(quantiles.values())), "_key string, _order long, _value double, _found array<double>"))
    estimates = [F.when(~F.isnan(F.col("_found")[i]), F.col("_found")[i]).alias(name) for i, name in enumerate(quantiles)]
    plain = [F.col("_order").alias(order), F.col("_value").alias(value), *estimates]
    if not by:
        return found.select(*plain)
    return found.join(df.select(_key_label(by).alias("_key"), *by).distinct(), "_key").select(*by, *plain)
