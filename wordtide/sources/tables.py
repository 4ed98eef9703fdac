"""Reading the Parquet tables the jobs run on.

Each table is one Parquet dataset named `<name>.parquet` inside a folder the
caller passes in. Projections and filters applied later reach the scan, so only
the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def arrivals(tweets: DataFrame) -> DataFrame:
    """One row per feed arrival.

    A reloaded batch leaves rows that are identical in every column and share
    their `seq`; those are one arrival. A redelivery has its own `seq` and stays.

    Because copies agree in every column, removing them is a hash `distinct`
    over the selected columns, placed after a hash partitioning on `seq`: no
    sort of the message text, and later groupings that include `seq` (such as
    per-message word counts) reuse the partitioning instead of shuffling again.
    """
    return tweets.repartition("seq").distinct()


def read_arrivals(spark: SparkSession, tables_dir: str, *columns: str, once_per: str = "seq") -> DataFrame:
    """The given columns of `tweets`, one row per feed arrival, or with `once_per="tweet_id"`
    one per message, its first arrival. No message text is shuffled to drop the others.

    The rows to drop are found from the key, `seq` and each row's place in its file, and
    taken out by an anti-join with the repeated keys and the row of each that stays. That
    table is as long as what was loaded or delivered again; Spark sends it to all tasks
    where its measured size is below the broadcast limit.
    """
    # Two rows of equal seq would need files of equal path hash and the same row number to be mixed up.
    place = F.struct(F.col("seq"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    tweets = read_table(spark, tables_dir, "tweets")
    repeated = (tweets.select(F.col(once_per).alias("_key"), place.alias("_place"))
                .groupBy("_key").agg(F.min("_place").alias("_kept"), F.count("*").alias("_copies"))
                .where("_copies > 1").select("_key", "_kept"))
    rows = tweets.select(*columns, F.col(once_per).alias("_own_key"), place.alias("_own"))
    surplus = (rows["_own_key"] == repeated["_key"]) & (rows["_own"] != repeated["_kept"])
    return rows.join(repeated, surplus, "left_anti").select(*columns)


def metric_points(points: DataFrame) -> DataFrame:
    """Distinct non-null points of each numeric series.

    Rows equal in (series, seq) are copies, so they count once; null values
    are skipped, as SQL aggregates do.
    """
    return points.where(points.value.isNotNull()).dropDuplicates(["series", "seq"])
