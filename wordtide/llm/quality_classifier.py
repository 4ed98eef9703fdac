"""A learned quality score: random-indexing word vectors, pooled per document,
into a two-layer network with calibrated probabilities.

Every word falls into one of a fixed number of buckets by its hash. A bucket's
vector sums the random signs of the buckets next to it over the whole corpus, so
the table of vectors has the same size however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import whole_text, worker_state

BUCKETS, SIZE, SIGNS = 8192, 32, 4           # word buckets, vector size, non-zero entries of a random index
REPEAT, CAPITALS = 0, 1                      # buckets for "same word again" and "written in capitals"
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 500                          # whose neighbouring words are added up together
PARTS = re.compile(r"\w+|[^\w]+")


def _buckets_of(word: bytes) -> bytes:
    """A word's letters and the signs around them count as words of their own."""
    text = word.decode()
    parts = [text] if text.isalnum() else PARTS.findall(text)
    out = b"".join([(2 + crc32(part.lower().encode()) % (BUCKETS - 2)).to_bytes(2, "little") for part in parts])
    return out + CAPITALS.to_bytes(2, "little") if len(text) > 3 and text.isupper() else out


def bucketed(text: bytes, known: dict[bytes, bytes]) -> np.ndarray:
    words = text.split()
    parts = list(map(known.get, words))
    if None in parts:
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = _buckets_of(word)
        parts = [known[w] for w in words]
    return np.frombuffer(b"".join(parts), "<u2").astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, each of unit length, from every text of `docs`."""
    rng = np.random.default_rng(5)
    places, signs = rng.integers(0, SIZE, (SIGNS, BUCKETS)), rng.choice([-1.0, 1.0], (SIGNS, BUCKETS))
    names = ["bucket", *(f"v{i}" for i in range(SIZE))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state("word buckets", dict)
        total, seen = np.zeros(BUCKETS * SIZE), np.zeros(BUCKETS)
        texts = (text.as_py() for batch in batches for text in batch.column(0))
        while part := [bucketed(text, known) for text in islice(texts, TEXTS_AT_ONCE)]:
            words = np.concatenate(part)
            seen += np.bincount(words, minlength=BUCKETS)
            text = np.repeat(np.arange(len(part)), [len(p) for p in part])
            same = text[1:] == text[:-1]                 # the last word of a text isn't next to the first of another
            left, right = words[:-1][same], words[1:][same]
            for at, near in ((left, right), (right, left)):
                for place, sign in zip(places, signs):
                    total += np.bincount(at * SIZE + place[near], sign[near], len(total))
        for place, sign in zip(places, signs):           # a word is also near itself, each time it occurs
            np.add.at(total, np.arange(BUCKETS) * SIZE + place, sign * seen)
        table = total.reshape(BUCKETS, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c.astype(np.int64)) for c in table[used].T)], names=names)

    parts = docs.select(whole_text().cast("binary")).mapInArrow(count, ", ".join(f"{n} long" for n in names))
    found = np.array(parts.groupBy("bucket").agg(*[F.sum(n) for n in names[1:]]).collect(), float).reshape(-1, SIZE + 1)
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[found[:, 0].astype(int)] = found[:, 1:] / np.maximum(np.linalg.norm(found[:, 1:], axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(text: bytes, vectors: np.ndarray, known: dict[bytes, bytes]) -> np.ndarray:
    """Mean of the word vectors, and how much they vary. Texts without words give zeros."""
    words = bucketed(text, known)
    if not len(words):
        return np.zeros(2 * SIZE)
    again = np.count_nonzero(words[1:] == words[:-1])
    counts = np.bincount(words, minlength=BUCKETS)
    counts[REPEAT] += again
    used = np.flatnonzero(counts)
    share, own = counts[used] / counts.sum(), vectors[used]
    mean = share @ own
    return np.concatenate([mean, np.sqrt(np.maximum(share @ own**2 - mean**2, 0))])


class Classifier(NamedTuple):
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray        # first layer, the last row is its bias
    outer: np.ndarray        # second layer, likewise
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.scale @ self.inner[:-1] + self.inner[-1], 0)
        return hidden @ self.outer[:-1] + self.outer[-1]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 3) -> Classifier:
    """Adam on four fifths of the rows; the rest set the temperature. Without two
    classes every score is the share of good rows, or one half."""
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1] + 1, hidden)), rng.normal(0, hidden**-0.5, hidden + 1)]
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2 or len(y) < 20:
        return Classifier(vectors, centre, scale, weights[0] * 0, np.r_[np.zeros(hidden), np.log(share / (1 - share))], 1.0)
    order = rng.permutation(len(y))
    fitting, held = order[len(y) // 5:], order[:len(y) // 5]
    z = (x - centre) / scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(fitting)
        for start in range(0, len(fitting), 128):
            rows = fitting[start:start + 128]
            before = z[rows] @ weights[0][:-1] + weights[0][-1]
            active = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ weights[1][:-1] + weights[1][-1], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[1][:-1]) * (before > 0)
            slopes = [np.vstack([z[rows].T @ back, back.sum(axis=0)]) + 1e-4 * weights[0], np.r_[active.T @ error, error.sum()]]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    made = Classifier(vectors, centre, scale, *weights, 1.0)
    logits, sign = made.logits(x[held]), 2 * y[held] - 1
    loss = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
    return made._replace(temperature=float(min(loss, key=loss.get)))


def held_out() -> Column:
    """A fifth of the documents, by a hash of their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000) -> Classifier:
    """Learn from labels (doc_id, quality 0 or 1). The word vectors come from all
    texts; the network sees at most `max_rows` labelled ones, chosen by a hash of
    their id, none of them held out."""
    vectors = word_vectors(docs)
    chosen = (labels.where("doc_id is not null and quality is not null").where(~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state("word buckets", dict)
        for batch in batches:
            x = [pooled(t.as_py(), vectors, known) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(x, pa.list_(pa.float64()))], names=["doc_id", "quality", "x"])

    rows = docs.select("doc_id", whole_text().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = sorted(rows.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
                   .mapInArrow(pool, "doc_id long, quality int, x array<double>").limit(max_rows).collect())
    x = np.array([r.x for r in found], float).reshape(-1, 2 * SIZE)
    return fit(vectors, x, np.array([r.quality for r in found], float))


def score(docs: DataFrame, model: Classifier, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted for every
    row. Only the text counts; null and empty texts are scored like a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state("word buckets", dict)
        for batch in batches:
            x = np.array([pooled(t.as_py(), model.vectors, known) for t in batch.column(1)]).reshape(-1, 2 * SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
