"""Word vectors: sums over neighbouring words, many texts at a time."""

from __future__ import annotations

import random

import numpy as np

from wordtide.llm import quality_classifier as qc


def test_vectors_add_up_the_neighbours_within_each_text(spark):
    rng = random.Random(4)
    texts = [None, "", "one"] + [" ".join(rng.choices(["Some", "words,", "a_b", "LOUD", "x", "été!"], k=rng.randint(1, 9))) for _ in range(1200)]
    found = qc.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))

    draws = np.random.default_rng(5)
    places, signs = draws.integers(0, qc.SIZE, (qc.SIGNS, qc.BUCKETS)), draws.choice([-1.0, 1.0], (qc.SIGNS, qc.BUCKETS))
    index = np.zeros((qc.BUCKETS, qc.SIZE))
    for place, sign in zip(places, signs):
        np.add.at(index, (np.arange(qc.BUCKETS), place), sign)
    expected = np.zeros_like(index)
    for text in texts:
        words = qc.bucketed((text or "").encode(), {}).tolist()
        for i, word in enumerate(words):
            expected[word] += index[[word, *words[max(i - 1, 0):i], *words[i + 1:i + 2]]].sum(axis=0)
    assert np.allclose(found, expected / np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9))
