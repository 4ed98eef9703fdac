"""Near-duplicate documents by 64-bit SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import keep_rows, saved, text_key, whole_text
from wordtide.operators.components import connected_components

BITS = 64
SEED = 42
BLOCK = 255 * 200                            # shingles counted at a time
ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text: a bit is 1 if it is set in over half of
    the shingles' XXH64 values. A-Z count as a-z; words are split at ASCII white
    space. A text with fewer words is one shingle; one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], np.uint64)
        # Eight counters of eight bits in a word: sums of at most 255 cannot overflow.
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & ONES, np.arange(0, len(hashes), 255))
            ones[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(ends)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key and bits (the fingerprint as a signed BIGINT) per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time, so that a batch of long texts is never held twice.
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["doc_id", "text_key", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(bits: range, radius: int) -> list[int]:
    """All masks that flip at most `radius` of the given bit positions."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(bits, n)]


def close_pairs(prints: DataFrame, max_distance: int = 2, segments: int = 2, crowded: int = 500) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints `prints.bits` that differ in
    1 to `max_distance` bits, some of them more than once.

    Two such fingerprints are very close in at least one segment. Each one looks
    up the small Hamming ball around each of its segments in a table of segments,
    and whole distances are checked. The balls shrink by the pigeonhole rule: with
    distance 2 and two segments, one ball has radius 1 and the other radius 0.
    A segment value shared by over `crowded` fingerprints would give a pair for
    each two of them; lookups there go on to the ball around the other bits and
    match whole fingerprints, so each costs a fixed number of rows.
    """
    width = BITS // segments
    radius, spare = divmod(max_distance, segments)
    balls = []
    for s in range(segments):
        own = radius if s <= spare else radius - 1
        bits = range(s * width, BITS if s == segments - 1 else (s + 1) * width)
        if own >= 0:
            balls.append((s, bits, own))
    segment = lambda bits: F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))

    table = prints.select("bits", F.explode(F.array(*[
        F.struct(F.lit(s).alias("s"), segment(bits).alias("part")) for s, bits, _ in balls])).alias("at")).select("bits", "at.*")
    full = saved(table.groupBy("s", "part").count().where(F.col("count") > crowded).select("s", "part"), "crowded")
    # Of two segments that differ, only the smaller one's ball has to reach the other.
    probes = table.withColumn("flip", F.explode(_by_segment(balls)))
    probes = probes.select(F.col("bits").alias("a"), "s", F.col("part").alias("own"), F.col("part").bitwiseXOR(F.col("flip")).alias("part"),
                           F.bit_count("flip").alias("flipped")).where("part >= own")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))

    sparse = (probes.join(table.join(full, ["s", "part"], "left_anti").withColumnRenamed("bits", "b"), ["s", "part"])
              .where((F.col("part") > F.col("own")) | (F.col("a") < F.col("b"))))
    rest = {s: [b for b in range(BITS) if b not in bits] for s, bits, _ in balls}
    flips = F.lit(None).cast("array<bigint>")
    for s, _, own in balls:
        for used in range(own + 1):
            masks = F.lit(_ball(rest[s], max_distance - used)).cast("array<bigint>")
            flips = F.when((F.col("s") == s) & (F.col("flipped") == used), masks).otherwise(flips)
    dense = (probes.join(full, ["s", "part"], "left_semi")
             .withColumn("other", F.explode(flips))
             .select("a", F.col("a").bitwiseXOR(F.col("own")).bitwiseXOR(F.col("part")).bitwiseXOR(F.col("other")).alias("b"))
             .join(prints.select(F.col("bits").alias("b")), "b"))
    return (sparse.select("a", "b").unionByName(dense.select("a", "b"))
            .where((F.col("a") != F.col("b")) & (distance <= max_distance)))


def _by_segment(balls: list[tuple[int, range, int]]) -> Column:
    masks = F.lit(None).cast("array<bigint>")
    for s, bits, own in balls:
        masks = F.when(F.col("s") == s, F.lit(_ball(bits, own)).cast("array<bigint>")).otherwise(masks)
    return masks


def find_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints at most `max_distance` bits apart.

    Returns doc_id, text_key, bits, fingerprint (16 hex digits), component_id (the
    smallest doc_id reachable over links, null if none of them has an id) and
    stays (true for one document of each group). Null and empty texts have the
    fingerprint zero, which is linked like any other. Repeated rows share a result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")), "distinct")
    roots = connected_components(close_pairs(distinct.select("bits"), max_distance))
    members = saved(distinct.join(roots, distinct.bits == roots.node, "left")
                    .select("bits", "first", F.coalesce("root", "bits").alias("root")), "members")
    groups = saved(members.groupBy("root").agg(F.min("first").alias("chosen")), "groups")
    members = saved(members.join(groups, "root").select("bits", "chosen"), "chosen")
    return prints.join(members, "bits").select(
        "doc_id", "text_key", "bits", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("chosen.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("text_key") == F.col("chosen.text_key"))).alias("stays"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """`docs` with one document of each near-duplicate group, all columns kept."""
    return keep_rows(docs, find_near_copies(docs, shingle_words, max_distance).where("stays"))
