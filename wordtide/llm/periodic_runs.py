"""Finding stretches of text that repeat themselves with a fixed period.

Periods are searched by octave: for periods from P to 2P-1 a document is covered with
overlapping tiles of 8P words, three periods apart. Inside a tile the Z-function of the
words after its centre, and that of the words before it, give for every period at once
how far the repetition reaches. Each find is a fragment; fragments of one document and
period are brought together by a shuffle and stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.storage import saved, whole_text

FRAGMENT = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("period", pa.int64())])
BATCH = 500                                  # documents searched together


def z_function(words: list[int], stop: int) -> list[int]:
    """For each place before `stop`, how many words from there equal the first ones."""
    n, reach = len(words), [0] * stop
    left = right = 0
    for i in range(1, stop):
        k = min(right - i, reach[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        reach[i] = k
    return reach


def solve_tile(words: list[int], centre: int, octave: int, least: int, times: int) -> list[tuple[int, int, int]]:
    """(start, stop, period) of each stretch around `centre` whose words equal those one
    period later, for periods from `octave` to twice that, multiples of shorter periods left out.

    A stretch that reaches the tile's edge is returned however short: its neighbours decide.
    """
    width, last = 3 * octave, min(2 * octave, len(words) - centre)
    after = z_function(words[centre:], last)
    before = words[:centre][::-1]
    mirrored = z_function([*before, -2, *words[:centre + last][::-1]], centre + 1 + last)
    found, shortest = [], []
    for q in range(1, last):
        ahead, back = after[q], mirrored[centre + 1 + last - q]
        if ahead + back < (times - 1) * octave or any(
                q % p == 0 and ahead + q <= far + p and back <= near for p, far, near in shortest):
            continue
        shortest.append((q, ahead, back))
        if q >= octave and (ahead >= width or back >= width or ahead + back + q >= max(least, times * q)):
            found.append((centre - back, centre + ahead, q))
    return found


def tiled_fragments(codes: np.ndarray, lengths: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int, int, int]]:
    """(document, start, stop, period) of all fragments in a batch of documents.

    `codes` holds the words of all documents as numbers, none shared by two documents.
    Only tiles where three words, `octave` places apart, recur at one distance are
    solved; every run of `times` periods has such words at each tile centre it covers.
    """
    starts = np.cumsum(lengths) - lengths
    octave = 1
    while octave * times <= lengths.max(initial=0):
        place = np.flatnonzero(np.repeat(lengths >= max(least, times * octave), lengths))
        words = codes[place]
        padded = np.append(words, np.full(-len(words) % octave, -1))
        same = padded[octave:].reshape(-1, octave) == padded[:-octave:octave, None]
        rows = np.flatnonzero((same[:-2] & same[1:-1] & same[2:]).any(axis=1))
        for centre in np.unique(rows + -rows % 3) * octave:
            low = max(0, centre - 3 * octave)
            for start, stop, period in solve_tile(words[low:centre + 5 * octave].tolist(), int(centre - low), octave, least, times):
                at = place[low + start]
                document = int(np.searchsorted(starts, at, "right")) - 1
                first = int(at - starts[document])
                yield document, first, first + stop - start, period
        octave *= 2


def _solved(docs: DataFrame, least: int, times: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            codes, lengths, joined, base = [np.empty(0, np.int64)], [], [], 0
            for text in batch.column(1):
                words = text.as_py().split()     # a word's number is the place where it first stands
                codes.append(np.fromiter(map({}.setdefault, words, count(base)), np.int64, len(words)))
                lengths.append(len(words))
                joined.append(b" ".join(words))
                base += len(words)
            fragments: list[list[tuple[int, int, int]]] = [[] for _ in joined]
            for document, *fragment in tiled_fragments(np.concatenate(codes), np.array(lengths), least, times):
                fragments[document].append(tuple(fragment))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths, pa.int64()), pa.array([sha256(t).hexdigest() for t in joined]),
                pa.array([t.decode() if f else None for t, f in zip(joined, fragments)], pa.string()),
                pa.array([[dict(zip(("start", "stop", "period"), x)) for x in f] for f in fragments], pa.list_(FRAGMENT)),
            ], names=["doc_id", "n_words", "text_sha256", "text", "fragments"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, text_sha256 string, text string, "
             "fragments array<struct<start: long, stop: long, period: long>>")


def stitched(fragments: DataFrame) -> DataFrame:
    """Fragments (row, period, start, stop) with those that overlap or touch made one."""
    ordered = Window.partitionBy("row", "period").orderBy("start", "stop")
    earlier = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = fragments.withColumn("new", F.coalesce((F.col("start") > earlier).cast("int"), F.lit(1)))
    return (marked.withColumn("part", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("row", "period", "start", "stop"))


def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words left when each run keeps only its first period."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        words = text.split(" ")
        kept = np.ones(len(words), bool)
        for run in own or ():
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        out.append(" ".join([words[i] for i in np.flatnonzero(kept)]))
    return pa.array(out, pa.string())


def find_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """The periodic runs of every document, and its text with each run cut to one period.

    A run is a stretch of words with smallest period q, at least `least_words` and
    `least_periods` (4 or more) times q long, that can't be extended. Words are split at
    ASCII white space. Returns one row for every row of `docs`, repeated ones too: doc_id,
    n_words, runs (start, period, length in words; by start, then period), text (what is
    left, words joined by one space; null where nothing repeats and the text stays as it
    is) and text_sha256 (of the words that are left, for all documents). Null text has no words.
    """
    if least_periods < 4:
        raise ValueError("tiles three periods apart find runs of four periods or more")
    solved = saved(_solved(docs, least_words, least_periods).withColumn("row", F.monotonically_increasing_id()), "runs")
    fragments = solved.select("row", F.explode("fragments").alias("f")).select("row", "f.*")
    length = F.col("stop") - F.col("start") + F.col("period")
    runs = (stitched(fragments).withColumn("length", length)
            .where(F.col("length") >= F.greatest(F.lit(least_words), least_periods * F.col("period")))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    none = F.array().cast("array<struct<start: long, period: long, length: long>>")
    found = (solved.where("text is not null").join(runs, "row", "left")
             .select("doc_id", "n_words", F.coalesce("runs", none).alias("runs"), F.arrow_udf(_collapsed, "string")("text", "runs").alias("text")))
    return (found.withColumn("text_sha256", F.sha2("text", 256))
            .unionByName(solved.where("text is null").select("doc_id", "n_words", none.alias("runs"), "text", "text_sha256")))
