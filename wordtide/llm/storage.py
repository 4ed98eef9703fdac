"""Intermediate tables and row keys shared by the operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the session's shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs only its running
    tasks. Reading files also gives joins an exchange on both sides, which lets
    Spark split the partitions of a very frequent key. The tables stay in the
    checkpoint folder, for its owner to clear with other checkpoints.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


T = TypeVar("T")


def worker_state(key: Hashable, make: Callable[[], T]) -> T:
    """What `make` gives, made once in each Python worker process.

    Functions reach executors with their code, so their own module variables are
    new in every task. What should outlast a task, such as a tokenizer with the
    words it has seen, is kept in a module of the process. Losing it only costs time.
    """
    kept = sys.modules.setdefault("wordtide_worker_state", ModuleType("wordtide_worker_state"))
    if key not in kept.__dict__:
        kept.__dict__[key] = make()
    return kept.__dict__[key]


def whole_text(text: str = "text") -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def text_key(text: str = "text") -> Column:
    """A hash of the text that tells apart rows which share a doc_id."""
    return F.xxhash64(whole_text(text))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` named by (doc_id, text_key) in `chosen`, all columns kept.

    Rows that repeat both the id and the text are one document: one row stays.
    """
    columns = docs.columns
    rows = docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), F.struct("*").alias("_row"))
    wanted = chosen.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).distinct()
    found = rows.join(wanted, rows._id.eqNullSafe(wanted._doc) & (rows._key == wanted._text), "left_semi")
    return (found.dropDuplicates(["_id", "_key"])
            .select(*[F.col("_row").getField(c).alias(c) for c in columns]))
