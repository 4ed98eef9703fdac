"""Exact deduplication by content-defined chunk recipes.

A text is cut where its content says so, each chunk gets a short identifier,
and a document becomes the ordered list of its chunks' identifiers. Only the
distinct chunks are ever shuffled as text, once, to prove that no two different
chunks share an identifier; documents are then compared by their lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import keep_rows, saved, text_key, whole_text

#: A chunk ends at the first sentence or line end after 1,022 characters; where
#: none follows within 16,382 characters it is cut there. Nothing is left out.
CHUNK = r"(?s).{1022,16382}?[.!?\n]\s|.{1,16384}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> Column:
    """128 bits from two differently seeded hashes."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(docs: DataFrame, attempts: int = 5) -> int:
    """A hash seed under which all different chunks of `docs` have different identifiers.

    Chunks are compared byte by byte: equal ones are merged before the shuffle,
    and an identifier left with two texts means that the next seed is tried.
    """
    for seed in range(attempts):
        chunks = docs.select(F.explode(_chunks(whole_text())).alias("chunk"))
        different = chunks.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if different.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise RuntimeError("chunk identifiers clash under every seed")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row of `docs`, which document of its group of equal texts stays.

    Returns doc_id, keep_id (the largest doc_id with this text), group_size,
    kept, text_sha256 and text_key. Null text counts as empty, and empty texts
    are equal. A null doc_id is smaller than any other. Rows that repeat both id
    and text share one decision; `drop_copies` leaves one of them.
    """
    seed = verified_seed(docs)
    recipes = saved(docs.select(
        "doc_id", text_key().alias("text_key"), F.sha2(whole_text(), 256).alias("text_sha256"),
        F.transform(_chunks(whole_text()), lambda chunk: _identifier(chunk, seed)).alias("recipe")), "recipes")
    recipes = recipes.withColumn("short", F.xxhash64("recipe"))
    groups = saved(recipes.groupBy("short", "recipe")
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1"), "copies")
    found = recipes.join(groups, ["short", "recipe"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256", "text_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each different text, all columns kept."""
    return keep_rows(docs, find_copies(docs).where("kept"))
