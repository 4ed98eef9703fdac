"""Finding and masking secrets: wide patterns propose, a random forest decides.

What ordinary words look like is learned from the corpus: its frequent words, and which
letters follow each other in all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.forest import Forest, chances, train_forest
from wordtide.llm.secret_examples import WORDS, example_findings
from wordtide.llm.storage import saved, whole_text

#: A run of 16 or more characters that keys are written with; it starts after the = that follows a name.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?:[A-Za-z0-9+/_-]*+=(?=[A-Za-z0-9+/_-]))?+([A-Za-z0-9+/=_-]{16,})")
KEY_WORDS = re.compile(r"token|secret|passw|passphrase|pwd|api.?key|auth(?!ors?\b)|bearer|private|credential|access|client", re.I)
#: A name with a key word, = or : after it, and the value: in quotes, or up to white space.
#: The value is only looked at, so that names inside it are found too.
KEYED = re.compile(rf"""(?:{KEY_WORDS.pattern})[\w.-]*+["'`\]]*+(?:\s*+:\s*+\w++\s*+=|\s*+[=:]++>?)\s*+(?:(?:bearer|basic)\s++)?"""
                   r"""(?="((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["'`]?(\S+))""", re.I)
AFTER_VALUE = "\"'`,;.)]}>"                   # signs that end a value without quotes, not part of it
IN_ADDRESS = re.compile(r"[?&][\w.-]*$")     # before a key word: its value ends at the next & or #
PASSWORD = re.compile(r"(?:passw|passphrase|pwd)[\w.-]*[\"'`\]]*\s*[=:]", re.I)
CALL = re.compile(r"[A-Za-z_][\w.]*[(\[]")
ATTRIBUTE = re.compile(r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$")
EXPRESSION = re.compile(r"^[$<{%(\[]|^(?:your|my|the)[_-]", re.I)
PLAIN_WORDS = re.compile(r"commit|sha|md5|hash|checksum|digest|order|file|call|http|uuid|\bid\b", re.I)
#: How keys of common services start, and signed web tokens.
KNOWN_FORMAT = re.compile(r"gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_live_|npm_|AIza|A[KS]IA[A-Z0-9]{16}$|eyJ[\w-]+\.[\w-]+\.")
#: Values in a place of their own: a password in an address, a private key's lines, a web token.
PLACED = re.compile(r"://(?:[^\s:/@]*+:)?([^\s/@]++)@|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+((?:[^-]|-(?!----))++)-----END"
                    r"|\b(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++)")
NEAR = 40                                    # characters looked at before a candidate
MASK = "<secret>"


class Language(NamedTuple):
    """Frequent words of a corpus, and the negative log-likelihood of each pair of letters."""
    words: frozenset[str]
    pairs: dict[str, float]

    def covered(self, value: str) -> float:
        """The share of `value` that known words make up, longest first from the left."""
        at, found, low = 0, 0, value[:200].lower()
        while at < len(low) - 3:
            size = next((n for n in range(min(12, len(low) - at), 3, -1) if low[at:at + n] in self.words), 0)
            found, at = found + size, at + (size or 1)
        return found / len(low)

    def strangeness(self, value: str) -> float:
        """Mean over the pairs of neighbouring letters; 0 without any."""
        low = value[:200].lower()
        pairs = [self.pairs.get(a + b, 12.0) for a, b in zip(low, low[1:]) if a.isalpha() and b.isalpha()]
        return sum(pairs) / len(pairs) if pairs else 0.0


def learn_language(docs: DataFrame, max_words: int = 5000) -> Language:
    """From all texts: letter pairs of all words, and the `max_words` most frequent words of
    four letters or more. The words of the made-up examples count as known."""
    runs = F.regexp_extract_all(whole_text(), F.lit("[A-Za-z]{3,}"), F.lit(0))
    counts = saved(docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                   .groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n")), "words")
    common = counts.where(F.length("word").between(4, 12)).orderBy(F.desc("n"), "word").limit(max_words).collect()
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    found = counts.select("n", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("n").alias("n")).collect()      # at most 26 * 26
    found = {r.pair: r.n for r in found} | {p: 1 for w in (WORDS if not found else ()) for p in map("".join, zip(w, w[1:]))}
    after = {a: sum(n for p, n in found.items() if p[0] == a) for a in {p[0] for p in found}}
    return Language(frozenset([*WORDS, *(r.word for r in common)]), {p: -log(n / after[p[0]]) for p, n in found.items()})


class Scanner(NamedTuple):
    forest: Forest
    language: Language


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be secrets, by start: long runs with a digit, every value named by a key
    word, and those with a place of their own. They may overlap."""
    found = {m.span(1) for m in CANDIDATE.finditer(text) if re.search(r"\d", m.group(1))}
    for m in PLACED.finditer(text):
        start, end = m.span(m.lastindex)
        found.add((start, start + len(text[start:end].rstrip())))
    for m in KEYED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:                 # without quotes
            value = m.group(3)
            if IN_ADDRESS.search(text, max(0, m.start() - NEAR), m.start()):
                value = re.split("[&#]", value, maxsplit=1)[0]
            end = start + len(value.rstrip(AFTER_VALUE))
        if start < end:
            found.add((start, end))
    return sorted(found)


def features(text: str, start: int, end: int, language: Language) -> list[float]:
    """Length, character make-up and transitions, dictionary cover, path, and neighbouring words."""
    value, before = text[start:end], text[max(0, start - NEAR):start]
    size = len(value)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    shares = [kinds.count(k) / size for k in range(4)]
    pairs = len(set(zip(value, value[1:]))) / max(1, size - 1)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, size - 1)
    hexadecimal = not re.search(r"[^0-9a-fA-F]", value)
    path = value.count("/") + (before[-1:] in ("/", ".", "\\")) + ("://" in before[-30:])
    return [min(size, 200), *shares, len(set(value)) / size, pairs, changes, hexadecimal, language.covered(value), language.strangeness(value), path,
            bool(KNOWN_FORMAT.match(value)), bool(re.search(r"://[^\s:/@]*:$", before)), before.rstrip().endswith("PRIVATE KEY-----"),
            bool(KEY_WORDS.search(before)), bool(PLAIN_WORDS.search(before)),
            bool(re.search(r"[=:]\s*[\"']?$", before)), bool(re.search(r"[\"']$", before)), bool(re.search(r"=\s*[\"']?$", before)),
            bool(PASSWORD.search(before)), bool(EXPRESSION.search(value)), bool(CALL.match(value)), bool(ATTRIBUTE.match(value)), value.count(" ")]


def train(findings: Iterable[tuple[str, int, int, bool]], language: Language) -> Scanner:
    """A scanner from labelled findings (text, start, end, is_secret). It learns from
    the candidates that cover them, which are the spans that a scan judges."""
    rows = [(features(text, *span, language), is_secret) for text, start, end, is_secret in findings
            for span in candidates(text) if span[0] < end and start < span[1]]
    forest = train_forest(np.array([row for row, _ in rows], float), np.array([is_secret for _, is_secret in rows]))
    return Scanner(forest, language)


def default_scanner(docs: DataFrame) -> Scanner:
    """A scanner that knows the words of `docs` and learned from made-up findings."""
    return train(example_findings(), learn_language(docs))


def scan(text: str, scanner: Scanner, threshold: float = 0.5) -> tuple[int, list[tuple[int, int]]]:
    """How many candidates the whole text has, and the spans of those judged secret."""
    found = candidates(text)
    if not found:
        return 0, []
    score = chances(scanner.forest, np.array([features(text, *span, scanner.language) for span in found], float))
    secrets: list[tuple[int, int]] = []
    for (start, end), s in zip(found, score):
        if s >= threshold:
            if secrets and start < secrets[-1][1]:           # they overlap: one secret
                start, end = secrets[-1][0], max(end, secrets.pop()[1])
            secrets.append((start, end))
    return len(found), secrets


def find_secrets(docs: DataFrame, scanner: Scanner | None = None, threshold: float = 0.5) -> DataFrame:
    """doc_id, n_candidates and secrets (start and end in code points) for each row, repeated ones too.

    The whole text is scanned; null and empty texts have none. Without a scanner
    of its own, the call uses `default_scanner`.
    """
    scanner = scanner or default_scanner(docs)

    @F.arrow_udf("struct<n_candidates: int, secrets: array<struct<start: int, end: int>>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [scan(t.as_py(), scanner, threshold) for t in texts]
        return pa.array([{"n_candidates": n, "secrets": [{"start": a, "end": b} for a, b in own]} for n, own in found],
                        pa.struct([("n_candidates", pa.int32()),
                                   ("secrets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return docs.select("doc_id", spans(whole_text()).alias("found")).select("doc_id", "found.*")


def mask_secrets(docs: DataFrame, scanner: Scanner | None = None, threshold: float = 0.5) -> DataFrame:
    """`docs` with each secret in `text` replaced by a mask; null stays null."""
    return docs.withColumn("text", masked(F.col("text"), scanner or default_scanner(docs), threshold))


def masked(text: Column, scanner: Scanner, threshold: float = 0.5) -> Column:

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            parts, at = [], 0
            for start, end in scan(text, scanner, threshold)[1] if text else []:
                parts += [text[at:start], MASK]
                at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(text)
