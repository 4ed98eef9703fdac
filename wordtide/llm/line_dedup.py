"""Removing runs of lines that the corpus has elsewhere.

Texts are cut into chunks of lines at places that their content chooses: where a rolling
hash over two lines is lower than beside it. The same run of lines has the same borders in
every document, however it is shifted. Borders that occur once rule out all lines around
them; the runs around the others are compared line by line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import saved, text_key, whole_text

LAST = 2**63 - 1                             # stands for a null doc_id: after all others
HAS_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]")


def _line_hashes(lines: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in lines), np.uint64, len(lines))


def _borders(lines: list[bytes], hashes: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines with words, and for each `run` of them in a row the place and the hash of
    its border: where the rolling hash of two lines next to each other is lowest."""
    worded = np.flatnonzero(np.fromiter(map(bool, map(HAS_WORD.search, lines)), bool, len(lines)))
    if len(worded) < run:
        return worded, np.empty(0, np.int64), np.empty(0, np.uint64)
    own = hashes[worded]
    rolling = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    places = np.arange(len(worded) - run + 1) + sliding_window_view(rolling, run - 1).argmin(axis=1)
    return worded, places, rolling[places]


def _all_borders(rows: DataFrame, run: int, seed: int) -> DataFrame:
    """id, text_key, border and n, how often the text has it, for every chunk border."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, borders, counts = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for i, text in enumerate(batch.column("text")):
                lines = text.as_py().split(b"\n")
                if len(lines) >= run:
                    _, places, found = _borders(lines, _line_hashes(lines, seed), run)
                    own, n = np.unique(found[np.flatnonzero(np.diff(places, prepend=-1))], return_counts=True)
                    at.append(np.full(len(own), i))
                    borders.append(own)
                    counts.append(n)
            rows_at = pa.array(np.concatenate(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows_at), batch.column("text_key").take(rows_at), pa.array(np.concatenate(borders).view(np.int64)),
                 pa.array(np.concatenate(counts))], names=["id", "text_key", "border", "n"])

    return rows.mapInArrow(find, "id long, text_key long, border long, n long")


def _runs(rows: DataFrame, run: int, seed: int) -> DataFrame:
    """id, text_key, first and last line, and the hashes of all lines of each run whose border is in the row's `borders`."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (text, borders) in enumerate(zip(batch.column("text"), batch.column("borders"))):
                lines = text.as_py().split(b"\n")
                hashes = _line_hashes(lines, seed)
                worded, _, own = _borders(lines, hashes, run)
                for k in np.flatnonzero(np.isin(own.view(np.int64), borders.values.to_numpy())).tolist():
                    first, last = int(worded[k]), int(worded[k + run - 1])
                    found.append((i, first, last, hashes[first:last + 1].tobytes()))
            at, first, last, content = zip(*found) if found else ((),) * 4
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("text_key").take(at), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 pa.array(content, pa.binary())], names=["id", "text_key", "first", "last", "content"])

    return rows.mapInArrow(find, "id long, text_key long, first int, last int, content binary")


def _clash(rows: DataFrame, seed: int) -> bool:
    """Whether two different lines of `rows` have one hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list({line for text in batch.column(0) for line in text.as_py().split(b"\n")})
            yield pa.RecordBatch.from_arrays([pa.array(_line_hashes(lines, seed).view(np.int64)), pa.array(lines, pa.binary())], names=["hash", "line"])

    different = rows.select("text").mapInArrow(find, "hash long, line binary").distinct()
    return not different.groupBy("hash").count().where("count > 1").isEmpty()


def remove_repeated_lines(docs: DataFrame, run: int = 3, attempts: int = 5) -> DataFrame:
    """Remove every run of `run` (3 or more) lines with words that an earlier place has too.

    Lines without a letter or digit don't count towards a run, but belong to it where they
    stand inside; so a heading, a bracket or a blank line never goes by itself. Longer runs
    go whole. The earliest place is the one with the smallest doc_id, then the first line; a
    null doc_id is the largest. A place that shares a line with the earliest one stays.

    Returns doc_id, n_lines, n_removed and kept_text for each row of `docs`. Null text is
    empty: one empty line. Rows that repeat id and text share a result. Runs are compared by
    hashes of their lines, after the lines themselves have shown that no two share a hash.
    """
    if run < 3:
        raise ValueError("a run needs three lines or more")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), text_key().alias("text_key"),
                       whole_text().cast("binary").alias("text"))
    for seed in range(attempts):
        borders = saved(_all_borders(rows, run, seed), "borders")
        again = saved(borders.groupBy("border").agg(F.sum("n").alias("n")).where("n > 1").select("border"), "again")
        wanted = borders.join(again, "border", "left_semi").groupBy("id", "text_key").agg(F.collect_set("border").alias("borders"))
        candidates = saved(rows.join(wanted, ["id", "text_key"]), "candidates")
        if not _clash(candidates, seed):
            break
    else:
        raise RuntimeError("line hashes clash under every seed")
    runs = saved(_runs(candidates, run, seed), "line-runs")
    firsts = saved(runs.groupBy("content").agg(F.min(F.struct("id", "text_key", "first", "last")).alias("place")), "firsts")
    apart = (F.col("id") != F.col("place.id")) | (F.col("text_key") != F.col("place.text_key")) | (F.col("first") > F.col("place.last"))
    gone = runs.join(firsts, "content").where(apart).groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("gone")):
                lines = text.as_py().split(b"\n")
                drop = {i for span in spans.as_py() or () for i in range(span["first"], span["last"] + 1)}
                out.append((len(lines), len(drop), b"\n".join([x for i, x in enumerate(lines) if i not in drop]) if drop else text.as_py()))
            n, removed, kept = zip(*out) if out else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["id", "n_lines", "n_removed", "kept"])

    return (rows.join(gone, ["id", "text_key"], "left")
            .mapInArrow(cut, "id long, n_lines long, n_removed long, kept binary")
            .select(F.when(F.col("id") < LAST, F.col("id")).alias("doc_id"), "n_lines", "n_removed", F.col("kept").cast("string").alias("kept_text")))
