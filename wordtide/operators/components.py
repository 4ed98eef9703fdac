"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import work_path


def _written(df: DataFrame, name: str) -> DataFrame:
    """`df` stored in the shared checkpoint folder, so that each turn starts from files."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); linked nodes share a root.

    Each round every node moves to the neighbour (or itself) of the lowest
    random rank, and the graph shrinks to the nodes that were chosen. New ranks
    each round make the number of rounds logarithmic, long chains included.
    """
    links = _written(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not links.isEmpty():
        turn += 1
        ranked = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("to"))
        moves = _written(links.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                         .select(F.col("a").alias("old"), F.least("near", ranked("a"))["to"].alias("new")), "moves")
        roots = _written(roots.join(moves, roots.root == moves.old, "left")
                         .select("node", F.coalesce("new", "root").alias("root")), "roots")
        left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        links = _written(links.join(left, "a").join(right, "b").where("to_a <> to_b")
                         .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return roots
