"""Packing tokenized documents into training sequences of a fixed capacity.

Documents become pieces, and pieces only matter by their length, so the packing
is planned on the histogram of lengths: a linear program over configurations
(which lengths share a sequence), solved with multiplicative weights, then
rounded. The plan's size depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtide.llm.storage import saved, whole_text, worker_state

CACHED_WORDS = 600_000
#: Words of Latin-1 letters, digits and ASCII signs but the apostrophe, and the parts that the tokenizer splits them into.
SIMPLE_WORD = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
PART = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Byte-level vocabularies write a byte that has no visible sign as a letter from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in VISIBLE)}
ID_BYTES = 4
SEPARATOR = bytes(ID_BYTES)                  # id 0 ends each document

#: Lengths that share a sequence, longest first, and how many sequences are so filled.
Configuration = tuple[tuple[int, ...], int]


def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _learn(tokenizer: Tokenizer, known: dict[bytes, bytes], words: list[bytes]) -> None:
    """Add the ids of new lower-case words. Simple ones are cut into letters, digits and signs,
    whose ids are known or come straight from the merges; the tokenizer does the others."""
    merge, hard = tokenizer.model.tokenize, []
    for word in words:
        text = word.decode()
        if SIMPLE_WORD.fullmatch(text):
            ids = []
            for part in PART.findall(text if text.isascii() else text.lower()):
                key = part.encode()
                if key not in known:
                    letters = part if part.isascii() else key.decode("latin-1").translate(BYTE_LETTERS)
                    known[key] = array("I", [t.id for t in merge(letters)]).tobytes()
                ids.append(known[key])
            known[word] = b"".join(ids)
        else:
            hard.append(word)
    for word, found in zip(hard, tokenizer.encode_batch_fast([w.decode() for w in hard], add_special_tokens=False)):
        known[word] = np.array(found.ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Each document's token ids and a closing 0, cut into pieces only where they exceed `capacity`.

    Returns doc_id, piece (from 0), start, length, ids (little-endian 32-bit numbers) and nth,
    which numbers the pieces of each length that one task made. Null text counts as empty and
    gives one piece of length 1. Strings of special tokens are ordinary text. The tokenizer must
    treat words apart (drop white space, as word-end BPE does), part letters from
    punctuation and ignore case: each different word is then encoded once and remembered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = worker_state(("words", tokenizer_file), lambda: (_tokenizer(tokenizer_file), {}))
        made = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().lower().split()
                parts = list(map(known.get, words))
                if None in parts:
                    if len(known) > CACHED_WORDS:
                        for old in list(islice(known, CACHED_WORDS // 2)):
                            del known[old]
                    _learn(tokenizer, known, [w for w in dict.fromkeys(words) if w not in known])
                    parts = [known[w] for w in words]
                ids = b"".join(parts) + SEPARATOR
                for n, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    own = ids[at:at + capacity * ID_BYTES]
                    length = len(own) // ID_BYTES
                    rows.append((doc_id, n, at // ID_BYTES, length, own, made[length]))
                    made[length] += 1
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()])],
                names=["doc_id", "piece", "start", "length", "ids", "nth"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, nth long"))


def _best_fill(prices: np.ndarray, capacity: int) -> list[int]:
    """Knapsack by dynamic programming: for every room up to the capacity, one length (the
    longest, of equals) of the lengths with the highest total price that fit in it."""
    lengths = np.flatnonzero(prices)[::-1].copy()
    worth, first = np.zeros(capacity + 1), [0] * (capacity + 1)
    own = prices[lengths]
    too_long = len(lengths) - np.searchsorted(lengths[::-1], np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        if (skip := too_long[room]) < len(lengths):
            values = worth[room - lengths[skip:]] + own[skip:]
            best = int(values.argmax())
            worth[room], first[room] = values[best], int(lengths[skip + best])
    return first


def _cover(counts: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """Configurations that hold all pieces, each the best by `prices` for its longest piece,
    and how much room each length's sequences leave unused on average (as a share).

    Where a length is used up, the knapsack is solved again for the lengths that are left.
    """
    left, uses, unused = counts.astype(float), {}, np.zeros(capacity + 1)
    while left.any():
        first = _best_fill(np.where(left > 0, prices, 0.0), capacity)
        for length in np.flatnonzero(left)[::-1].tolist():
            while left[length] > 0:
                inside, room = [length], capacity - length
                while take := first[room]:
                    inside.append(take)
                    room -= take
                copies = {size: inside.count(size) for size in inside}
                times = min(left[size] / n for size, n in copies.items())
                if not times:                    # something in it is used up
                    break
                for size, n in copies.items():
                    left[size] = max(left[size] - times * n, 0.0) if left[size] > times * n * (1 + 1e-12) else 0.0
                    unused[size] += times * n * room / capacity
                key = tuple(sorted(inside, reverse=True))
                uses[key] = uses.get(key, 0.0) + times
    return uses, unused / np.maximum(counts, 1)


def solve_weights(counts: np.ndarray, capacity: int, rounds: int = 6) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program by multiplicative weights: which
    lengths share a sequence, and how many sequences are filled so. It holds every piece.

    A length starts at the price of its share of a sequence, longer ones a little above it.
    Each round covers all pieces with the configurations that the prices favour, then raises
    the price of lengths whose sequences stayed partly empty. The round with the fewest
    sequences counts; none can have fewer than the total length asks for.
    """
    share = np.arange(capacity + 1) / capacity
    prices, best, fewest = share * (1 + 1e-3 * share), {}, np.inf
    for _ in range(rounds):
        uses, unused = _cover(counts, prices, capacity)
        if (total := sum(uses.values())) < fewest:
            best, fewest = uses, total
        if fewest <= counts @ share * 1.0005:
            break
        prices = prices * np.exp(0.5 * unused)
    return best


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 6) -> list[Configuration]:
    """Configurations and how often to use each, so that every piece has a place.

    The fractional solution is rounded up while there are pieces to fill a configuration;
    the few pieces then left go, longest first, where the least sufficient room is left.
    """
    left, by_room = counts.astype(int), {}
    for inside, times in sorted(solve_weights(counts, capacity, rounds).items(), key=lambda x: (-x[1], x[0])):
        copies = {size: inside.count(size) for size in inside}
        whole = min(int(np.ceil(times - 1e-9)), *(int(left[size]) // n for size, n in copies.items()))
        if whole:
            for size, n in copies.items():
                left[size] -= whole * n
            by_room.setdefault(capacity - sum(inside), []).append((inside, whole))
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            room = min((r for r, groups in by_room.items() if r >= length and groups), default=None)
            if room is None:
                fit = capacity // length
                full, rest = divmod(waiting, fit)
                if full:
                    by_room.setdefault(capacity - fit * length, []).append(((length,) * fit, full))
                if rest:
                    by_room.setdefault(capacity - rest * length, []).append(((length,) * rest, 1))
                break
            inside, times = by_room[room].pop()
            now = min(times, waiting)
            if times > now:
                by_room[room].append((inside, times - now))
            by_room.setdefault(room - length, []).append(((*inside, length), now))
            waiting -= now
    return [group for room in sorted(by_room) for group in by_room[room]]


class Places(NamedTuple):
    """For runs of pieces of one length, by rank: where they go. Sorted by length and rank."""
    length: np.ndarray
    first_rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places(plan: list[Configuration]) -> Places:
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for inside, times in plan:
        offset = 0
        for length in sorted(set(inside), reverse=True):
            copies = inside.count(length)
            rows.append((length, ranks.get(length, 0), copies, sequence, offset))
            ranks[length] = ranks.get(length, 0) + copies * times
            offset += copies * length
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length together: their
    numbers within the task that made them, plus the counts of earlier tasks."""
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return pieces.join(counts, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("earlier"))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """`pieces`, as `token_pieces` gives them (length at most `capacity`), with sequence_id and
    offset: sequences hold their pieces without gaps from 0. Other columns stay as they are."""
    names = [c for c in pieces.columns if c != "nth"]
    pieces = saved(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():       # at most `capacity` rows
        counts[length] = n
    found = places(plan_sequences(counts, capacity))
    big = int(counts.max()) + 1
    keys = found.length * big + found.first_rank

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.searchsorted(keys, length * big + rank, "right") - 1
        run_at, nth = np.divmod(rank - found.first_rank[at], found.copies[at])
        return pa.StructArray.from_arrays([pa.array(found.sequence[at] + run_at), pa.array(found.offset[at] + nth * length)],
                                          names=["sequence_id", "offset"])

    return _ranked(pieces).select(*names, place("length", "rank").alias("place")).select(*names, "place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize `docs` and place every piece: see `token_pieces` and `pack`."""
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences that `pack` planned, one row each: sequence_id, ids as an array, and
    pieces, which tells where each document's tokens stand in them."""
    @F.arrow_udf("array<int>")
    def joined(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b"".join(own.as_py()), "<i4") for own in ids], pa.list_(pa.int32()))

    place = ["offset", "length", "doc_id", "piece", "start"]
    inside = F.array_sort(F.collect_list(F.struct(*place, "ids")))         # no two share an offset
    return packed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id", joined("inside.ids").alias("ids"),
        F.transform("inside", lambda x: F.struct(*[x[c].alias(c) for c in place])).alias("pieces"))
