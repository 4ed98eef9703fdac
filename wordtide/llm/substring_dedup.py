"""Removing passages that already occur in an earlier document.

Level-wise doubling: only windows of half the length that are repeated are
extended to the full length. At the half length one window per stretch is looked
at, the one with the smallest hash, which equal passages choose alike. So most of
the corpus leaves the search after one narrow shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import saved, text_key, whole_text

LAST = 2**63 - 1                             # stands for a null doc_id: after all others
ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair, in this order."""
    mixed = (left * ODD[0]) ^ ((right + ODD[2]) * ODD[1])
    mixed ^= mixed >> np.uint64(32)
    mixed *= ODD[2]
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` words, doubled up from single words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = 1
    while size < length:
        step = min(size, length - size)      # the last two halves may overlap
        out = _joined(out[:-step], out[step:])
        size += step
    return out


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Half-length windows that stand for the full windows: their hashes, and for
    each full window the index of the half window inside it with the smallest hash."""
    half = window_hashes(words, window // 2)
    if len(words) < window:
        return half[:0], np.zeros(0, np.int64)
    inside = window - window // 2 + 1
    offsets = [sliding_window_view(half[i:i + 100_000 + inside - 1], inside).argmin(axis=1)
               for i in range(0, len(half) - inside + 1, 100_000)]
    chosen = np.concatenate(offsets)
    chosen += np.arange(len(chosen))
    return half, chosen


def _digest(words: list[bytes]) -> str:
    return sha256(b" ".join(words)).hexdigest()


def _first_look(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, found = [], [], []
        for text in batch.column("text"):
            words = text.as_py().split()
            half, chosen = anchors(words, window)
            counts.append(len(words))
            digests.append(_digest(words))
            found.append(np.unique(half[chosen]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
             pa.array(found, pa.list_(pa.int64()))], names=["id", "text_key", "n_words", "words_sha256", "anchors"])


def _extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The full windows around the repeated half windows of each text."""
    for batch in batches:
        starts, hashes = [], []
        for text, repeated in zip(batch.column("text"), batch.column("repeated")):
            words = text.as_py().split()
            half, chosen = anchors(words, window)
            at = np.flatnonzero(np.isin(half[chosen].view(np.int64), repeated.values.to_numpy()))
            starts.append(at.astype(np.int32))
            hashes.append(window_hashes(words, window)[at].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), batch.column("text"), pa.array(starts, pa.list_(pa.int32())),
             pa.array(hashes, pa.list_(pa.int64()))], names=["id", "text_key", "text", "starts", "hashes"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            words = text.as_py().split()
            edges = np.zeros(len(words) + 1, np.int64)
            at = starts.values.to_numpy()
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]))
            removed.append(int((~stays).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "text_key", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word inside a run of `window` words that also starts in a
    document with a smaller doc_id.

    Returns doc_id, text_key, n_words, n_removed, kept_text (the kept words joined
    by one space; null where nothing is removed) and kept_sha256, for each row of
    `docs`. Words are split at ASCII white space and compared as they are. Null
    text has no words; a null doc_id counts as the largest. Runs are compared by
    64-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), text_key().alias("text_key"),
                       whole_text().cast("binary").alias("text"))
    look = saved(rows.mapInArrow(lambda b: _first_look(b, window),
                                 "id long, text_key long, n_words long, words_sha256 string, anchors array<long>"), "anchors")
    # A document that repeats an earlier one goes whole, and adds nothing to the search.
    firsts = saved(look.groupBy("words_sha256").agg(F.min("id").alias("first_id")), "firsts")
    look = look.join(firsts, "words_sha256").withColumn("copy", F.col("first_id") < F.col("id"))

    half = look.where(~F.col("copy")).select("id", "text_key", F.explode("anchors").alias("hash"))
    shared = saved(half.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                   .where("low < high").select("hash"), "shared")
    repeated = (half.join(shared, "hash", "left_semi").groupBy("id", "text_key").agg(F.collect_set("hash").alias("repeated")))
    long = saved(rows.join(repeated, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
                 .mapInArrow(lambda b: _extend(b, window),
                             "id long, text_key long, text binary, starts array<int>, hashes array<long>"), "windows")

    full = long.select("id", "text_key", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(
        "id", "text_key", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    earliest = saved(full.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                     .where("low < high").select("hash", "low"), "earliest")
    spans = (full.join(earliest, "hash").where("low < id")
             .groupBy("id", "text_key").agg(F.collect_list("start").alias("starts")))
    cut = (long.select("id", "text_key", "text").join(spans, ["id", "text_key"])
           .mapInArrow(lambda b: _cut(b, window), "id long, text_key long, n_removed long, kept_text binary"))

    whole = F.col("copy") & (F.col("n_words") >= window)
    found = look.join(cut, ["id", "text_key"], "left")
    return found.select(
        F.when(F.col("id") < LAST, F.col("id")).alias("doc_id"), "text_key", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit("")).otherwise(F.col("kept_text").cast("string")).alias("kept_text"),
        F.when(whole, F.sha2(F.lit(""), 256)).when(F.col("kept_text").isNotNull(), F.sha2("kept_text", 256))
        .otherwise(F.col("words_sha256")).alias("kept_sha256"))
