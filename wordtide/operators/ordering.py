"""Dense 0-based positions in a total order, without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, saved with a reliable
checkpoint (so the partition layout is fixed even if an executor is lost),
counted per partition, and each row's position is its partition's offset plus
its index inside the partition. Only one row per partition reaches the small
offset table, which is joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.session import ensure_checkpoint_dir

_LOCAL_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def dense_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos") -> DataFrame:
    """`df` plus `pos_col` (BIGINT): the row's 0-based position when sorted by `order`.

    `order` should be a total order; ties get distinct but arbitrary positions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    per_part = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"))
    offsets = per_part.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: a size bounded by the partition count.
    return (ranked.join(F.broadcast(offsets.select("_part", "_off", "_mid0")), "_part")
                  .withColumn(pos_col, (F.col("_off") + F.col("_mid") - F.col("_mid0")).cast("long"))
                  .drop("_part", "_mid", "_off", "_mid0"))


def running_value(df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = (), name: str = "running",
                  highest: bool = False) -> DataFrame:
    """`df` plus `name`: the sum (or with `highest` the maximum) of `value` over all rows of
    the same `by` group up to this one in `order`, however large a group is.

    Rows are range-partitioned by group and order. Each partition adds up its own rows, and
    starts from what the earlier partitions of its group came to.
    """
    ensure_checkpoint_dir(df.sparkSession)
    merge, combine = (F.max, F.greatest) if highest else (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    ranked = df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranked.groupBy(*by, "_part").agg(merge(value).alias("_own"), F.count("*").alias("_rows"))
               .select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_part").alias("_to"), merge("_own").over(earlier).alias("_carried"),
                       F.count("*").over(earlier).alias("_parts")).where("_parts > 0").drop("_parts"))
    same = F.col("_part") == F.col("_to")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most one row for each partition: only a group that continues from an earlier one is carried.
    return (ranked.withColumn("_within", merge(value).over(within)).join(F.broadcast(carried), same, "left")
            .withColumn(name, combine(F.col("_carried"), F.col("_within"))).select(*df.columns, name))
