"""Rare spellings and the common words they most likely stand for.

Words up to two edits apart are found through shared keys, never by comparing all pairs.
Two short words share a string that is left when up to two letters are deleted from each.
Of the three parts that a long word is cut into, two edits leave one unchanged, at most two
places away in the other word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 16                                   # letters up to which deletions are the cheaper keys


def _less_one(word: Column) -> Column:
    """The word, and what is left without each of its letters."""
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda at: F.concat(
        F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))))


def _deletion_keys(word: Column) -> Column:
    once = _less_one(word)
    twice = F.flatten(F.transform(once, _less_one))
    return F.transform(F.array_distinct(F.when(F.length(word) < 8, once).otherwise(twice)), lambda left: F.xxhash64(left))


def _part(word: Column, nth: int, length: Column, moved: int = 0) -> Column:
    """Hash of the `nth` third of a word with `length` letters, looked for `moved` places on in `word`."""
    start, end = F.floor(length * nth / 3), F.floor(length * (nth + 1) / 3)
    return F.xxhash64(length.cast("int"), F.lit(nth), F.substring(word, (start + 1 + moved).cast("int"), (end - start).cast("int")))


def _keys(role: str) -> Column:
    """Hashes that a word shares with every word up to two edits away."""
    word = F.col("word")
    length = F.length(word)
    if role == "target":
        parts = [_part(word, nth, length) for nth in range(3)]
    else:
        parts = [_part(word, nth, length + longer, moved) for longer in range(-2, 3) for nth in range(3) for moved in range(-2, 3)]
    deletions = F.when(length <= SHORT + 2, _deletion_keys(word))
    return F.array_distinct(F.concat(F.coalesce(deletions, F.array().cast("array<bigint>")),
                                     F.when(length > SHORT, F.array(*parts)).otherwise(F.array().cast("array<bigint>"))))


def common_forms(counts: DataFrame, times: int = 10) -> DataFrame:
    """For each word of `counts` (word, n) that is a rare spelling: word, n, target, n_target, distance.

    A word is a rare spelling of another that occurs at least `times` as often and is one or
    two edits (letters inserted, deleted or replaced) away, at most a quarter of the
    shorter word's length. Of several, the nearest is the target, then the most frequent,
    then the first in code-point order. A target may itself be a rare spelling.
    """
    long_enough = counts.where(F.length("word") >= 4)
    rare = long_enough.select("word", "n", F.explode(_keys("rare")).alias("key"))
    common = long_enough.where(F.col("n") >= times).select(
        F.col("word").alias("target"), F.col("n").alias("n_target"), F.explode(_keys("target")).alias("key"))
    distance = F.levenshtein("word", "target", 2)
    found = (rare.join(common, "key").where((F.col("n_target") >= times * F.col("n")) & (F.abs(F.length("word") - F.length("target")) <= 2))
             .withColumn("distance", distance)
             .where((F.col("distance") >= 1) & (F.col("distance") * 4 <= F.least(F.length("word"), F.length("target")))))
    nearest = F.min(F.struct("distance", (-F.col("n_target")).alias("less"), "target")).alias("best")
    return found.groupBy("word", "n").agg(nearest).select(
        "word", "n", "best.target", (-F.col("best.less")).alias("n_target"), "best.distance")
