"""Spelling variants against a comparison of all pairs, on small made-up vocabularies."""

from __future__ import annotations

import random
from collections import Counter

from wordtide.llm import spelling
from wordtide.llm.spelling import group_variants, letter_runs
from wordtide.llm.storage import saved


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_of_all_pairs(counts, times):
    form, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        if near and -near[0][0] >= times * n:
            form[word] = near[0][1]
        rows[word] = (n, len(near))
    def root(word):
        while word in form:
            word = form[word]
        return word
    return {w: (form.get(w), root(w), n, near, counts.get(form.get(w))) for w, (n, near) in rows.items()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abé", k=rng.randint(3, 8))) for _ in range(120)]
    base += ["l" * 300, "l" * 301, "l" * 150 + "m" + "l" * 150, "aaaa", "aaaaa", "aaaaaa"]      # long words, repeated letters
    counts = Counter({w: rng.choice([1, 2, 3, 25, 260]) for w in base})
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 3
    found = group_variants(spark.createDataFrame(rows, "word string, near string").repartition(3), min_length=4, min_count=2, times=10)
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == groups_of_all_pairs(kept, 10)
    assert found.count() == len(kept)


def test_forms_are_followed_to_the_last(spark):
    chain = {"planets": 1, "planet": 10, "planetz": 100, "planetzo": 1000}
    words = spark.createDataFrame([(w,) for w, n in chain.items() for _ in range(n)], "word string")
    found = {r.word: (r.form, r.root) for r in group_variants(words, min_length=3, min_count=1).collect()}
    assert found["planets"] == ("planetz", "planetzo") and found["planet"] == ("planetz", "planetzo")
    assert found["planetzo"] == (None, "planetzo")


def test_letter_runs_and_empty_tables(spark):
    rows = [(1, "Überall STRASSEN-laternen don't_Wonderfully"), (2, None), (3, ""), (None, "xxabcdefg9abcdefgh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs, 7).collect()) == sorted(
        ["Überall", "strassen", "laternen", "wonderfully", "xxabcdefg", "abcdefgh"])
    assert group_variants(letter_runs(docs.limit(0))).collect() == []


def test_tables_with_a_row_for_each_letter_are_not_broadcast(spark):
    words = saved(spark.createDataFrame([("letters",), ("leters",)], "word string"), "few-words")      # a small file
    plan = spelling._edits(words, spelling.FIRST_LETTERS)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
