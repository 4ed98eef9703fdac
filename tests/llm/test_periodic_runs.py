"""Periodic runs against a search through all periods, on small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from wordtide.llm.periodic_runs import find_runs, tiled_fragments


def runs_by_all_periods(words, least=6, times=4):
    """(start, period, length) of every run, from the stretches that equal themselves q words later."""
    shortest = {}
    for q in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(least, times * q):
                    shortest.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, q, length) for (start, length), q in shortest.items())


def collapsed(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "x " + "a b c " * 9 + "a b y", "no " * 3000]
    for _ in range(150):                         # few different words, so that runs overlap and nest
        texts.append(" ".join(rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, 90))))
    for _ in range(60):                          # planted periods of any size between ordinary words
        words = []
        for _ in range(rng.randint(1, 3)):
            span = [str(rng.randint(0, 400)) for _ in range(rng.randint(1, 60))]
            words += [str(rng.randint(0, 400)) for _ in range(rng.randint(0, 50))]
            words += (span * 9)[:rng.randint(3 * len(span), 8 * len(span))]
        texts.append("\t".join(words))
    return texts


def test_runs_equal_all_periods(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, "b " * 9), (8, texts[8]), (8, "c " * 7)]       # no id; one id three times
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, runs string").repartition(3)
    expected = []
    for i, text in rows:
        words = (text or "").split()
        runs = runs_by_all_periods(words)
        left = collapsed(words, runs)
        expected.append((i or -1, len(words), runs, sha256(left.encode()).hexdigest()))
    found = find_runs(docs).collect()
    assert sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.text_sha256) for r in found) == sorted(expected)
    assert all(sha256(r.text.encode()).hexdigest() == r.text_sha256 for r in found if r.text is not None)
    assert all(r.text is not None for r in found if r.runs)


def test_empty_table_and_refused_setting(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_runs(docs).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, least_periods=2)


def test_work_stays_in_proportion_for_one_repeated_word():
    # 100,000 equal words: only the first octave may return fragments, a fixed number for each tile.
    found = list(tiled_fragments(np.zeros(100_000, np.int64), np.array([100_000]), 6, 4))
    assert {period for *_, period in found} == {1}
    assert len(found) <= 100_000 / 3 + 1
