"""Rare spellings against a comparison of all pairs, on a small made-up vocabulary."""

from __future__ import annotations

import random

from wordtide.operators.variants import common_forms


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def by_all_pairs(counts, times=10):
    found = {}
    for word, n in counts.items():
        near = [(d, -m, other) for other, m in counts.items()
                if m >= times * n and abs(len(word) - len(other)) <= 2 and 1 <= (d := edits(word, other)) <= min(2, min(len(word), len(other)) // 4)]
        if near:
            distance, less, target = min(near)
            found[word] = (n, target, -less, distance)
    return found


def test_equal_to_all_pairs(spark):
    rng, counts = random.Random(12), {}
    for length in [*range(2, 13), 15, 16, 17, 18, 19, 20, 30, 60]:
        for _ in range(12):                      # a word and some of its misspellings, around every length where the keys change
            word = "".join(rng.choices("abé#😀", k=length))
            counts[word] = rng.choice([9, 10, 120, 3000])
            for _ in range(4):
                other = list(word)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(other) + 1)
                    other[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
                counts.setdefault("".join(other), rng.choice([1, 2, 12, 300]))
    df = spark.createDataFrame([*counts.items()], "word string, n long").repartition(4)
    found = {r.word: (r.n, r.target, r.n_target, r.distance) for r in common_forms(df).collect()}
    assert len(found) > 100
    assert found == by_all_pairs(counts)
    assert common_forms(df.limit(0)).collect() == []
