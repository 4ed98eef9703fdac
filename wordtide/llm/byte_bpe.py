"""Byte-level BPE as a finite-state transducer that is built while it runs.

The merges of a vocabulary decide one last token for every prefix of a text:
the one token that ends there and may stand after the last token before it. So
a text can be read once, byte by byte. A state remembers the starts from which a
token may still grow; tokens on which all of them agree are final and leave the
transducer, however long the text is. States and transitions are made when a
text first needs them; beyond a limit, further ones are made anew each time.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import whole_text, worker_state

CACHED_PIECES = 600_000
MAX_STATES = 80_000
ROWS = 500                                   # texts whose tokens are held at a time
SPACE_RUN = re.compile(r" (?:\s|\Z)")
FINAL = 1 << 60                              # later than every merge


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token, space, rank) by their bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State:
    """Where a text stands: the last final token, and for each start from which a
    token may still grow, the bytes since it and the tokens before it that are
    not yet final. The last start is the current position."""

    __slots__ = ("last", "starts", "moves")

    def __init__(self, last: bytes, starts: tuple[tuple[bytes, tuple[bytes, ...]], ...]) -> None:
        self.last, self.starts = last, starts
        self.moves: dict[int, tuple[_State, tuple[int, ...]]] = {}


class Transducer:
    """Encodes byte strings with the merges that the ranks stand for."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES) -> None:
        self.ranks, self.max_states = ranks, max_states
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[bytes, tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]] = {}
        self.allowed: dict[tuple[bytes, bytes], bool] = {}
        self.start = _State(b"", ((b"", ()),))
        self.states: dict[tuple, _State] = {}

    def _edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """While merges build the token: its first part and its last part over
        time, each with the rank of the merge that ends it."""
        if token not in self.edges:
            parts = [token[i:i + 1] for i in range(len(token))]
            first, last = [], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, FINAL), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.edges[token] = ([*first, (token, FINAL)], [*last, (token, FINAL)])
        return self.edges[token]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens across their border. At equal
        rank the merge further left comes first."""
        key = (left, right)
        known = self.allowed.get(key)
        if known is None:
            ends, begins = self._edges(left)[1], self._edges(right)[0]
            i = j = 0
            known = True
            while True:
                (a, until_a), (b, until_b) = ends[i], begins[j]
                across = self.ranks.get(a + b, FINAL)
                if across < until_a and across <= until_b and across < FINAL:
                    known = False
                    break
                if until_a == until_b == FINAL:
                    break
                if until_a <= until_b:
                    i += 1
                else:
                    j += 1
            if len(self.allowed) < 2 * self.max_states:
                self.allowed[key] = known
        return known

    def _move(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The next state and the tokens that become final. Kept for the next time,
        unless there are already `max_states` states."""
        added, grown, ending = bytes((byte,)), [], None
        for since, waiting in state.starts:
            token = since + added
            if ending is None and token in self.ranks:
                before = waiting[-1] if waiting else state.last
                if not before or self._may_follow(before, token):
                    ending = (*waiting, token)
            if token in self.beginnings:
                grown.append((token, waiting))
        grown.append((b"", ending))
        agreed, oldest = 0, grown[0][1]
        while agreed < len(oldest) and all(len(w) > agreed and w[agreed] == oldest[agreed] for _, w in grown):
            agreed += 1
        final = ending[:agreed]
        if agreed:
            grown = [(since, waiting[agreed:]) for since, waiting in grown]
        key = (final[-1] if final else state.last, tuple(grown))
        target = self.states.get(key)
        if target is None:
            target = _State(*key)
            if len(self.states) >= self.max_states:
                return target, tuple([self.ranks[t] for t in final])
            self.states[key] = target
        out = state.moves[byte] = (target, tuple([self.ranks[t] for t in final]))
        return out

    def encode(self, text: bytes) -> list[int]:
        out: list[int] = []
        state = self.start
        for byte in text:
            state, final = state.moves.get(byte) or self._move(state, byte)
            if final:
                out += final
        return out + [self.ranks[t] for t in state.starts[-1][1]]


class WordEncoder:
    """Token ids of whole texts, remembering words and pieces that were seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.transducer, self.split = Transducer(ranks), regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}

    def pieces_of(self, text: str) -> bytes:
        out = []
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) > CACHED_PIECES:
                    self.pieces.clear()
                ids = self.pieces[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Where each space stands alone, a match starts at every space, so words
        are looked up one by one; other texts are split as a whole."""
        first, *words = text.split(" ")
        if SPACE_RUN.search(text):
            return np.frombuffer(self.pieces_of(text), "i4")
        parts = list(map(self.words.get, words))
        if None in parts:
            if len(self.words) > CACHED_PIECES:
                self.words.clear()
            for i, part in enumerate(parts):
                if part is None:
                    word = words[i]
                    parts[i] = self.words.get(word) or self.words.setdefault(word, self.pieces_of(" " + word))
        return np.frombuffer(self.pieces_of(first) + b"".join(parts), "i4")


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str, read_back: bool = False) -> DataFrame:
    """doc_id and ids (array of token ids) for the whole text of each row, and, if
    asked for, `text` as it is decoded from the ids.

    The text is split by `pattern`, which must let a space begin the match of the
    word after it, and each match is encoded on its own, without special tokens.
    Null and empty texts have no tokens.
    """
    key = ("byte BPE", pattern, len(ranks), hash(frozenset(ranks.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(key, lambda: WordEncoder(ranks, pattern))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                own = batch.slice(start, ROWS)
                ids = [encoder.encode(t.as_py()) for t in own.column(1)]
                columns = [own.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if read_back:
                    columns.append(pa.array([read_ids(i, encoder.tokens) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "text"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>" + ", text string" * read_back)


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text as soon as its bytes are complete: a token may end inside a character.
    Bytes that are not UTF-8 become the replacement character."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token in ids:
        if text := decoder.decode(tokens[token]):
            yield text
    if text := decoder.decode(b"", True):
        yield text


def read_ids(ids: np.ndarray, tokens: dict[int, bytes], block: int = 4096) -> str:
    """The text of all ids, decoded block by block like a stream."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    own = ids.tolist()
    parts = [decoder.decode(b"".join([tokens[t] for t in own[i:i + block]])) for i in range(0, len(own), block)]
    return "".join([*parts, decoder.decode(b"", True)])


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`encoded` (doc_id, ids) with `text`, read back from the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            texts = [read_ids(ids.values.to_numpy(), tokens) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
