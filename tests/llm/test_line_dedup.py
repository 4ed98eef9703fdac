"""Repeated runs of lines against a comparison of all runs, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wordtide.llm.line_dedup import LAST, remove_repeated_lines


def expected_rows(rows, run=3):
    """Every run of `run` lines with words, looked up among all runs at earlier places."""
    first, out = {}, []
    for i, text in sorted(set(rows), key=lambda r: LAST if r[0] is None else r[0]):
        lines = (text or "").split("\n")
        worded = [n for n, x in enumerate(lines) if re.search(r"[^\W_]", x)]
        gone = set()
        for start, end in zip(worded, worded[run - 1:]):
            place = first.setdefault(tuple(lines[start:end + 1]), (i, text, end))
            if place[:2] != (i, text) or start > place[2]:
                gone |= {*range(start, end + 1)}
        kept = "\n".join(x for n, x in enumerate(lines) if n not in gone)
        out += [(i, len(lines), len(gone), kept)] * rows.count((i, text))
    return Counter(out)


def test_equal_to_all_runs(spark):
    rng = random.Random(8)
    shared = [f"shared line {i}" for i in range(9)]
    texts = ["\n".join(rng.choice(["", " ", "}", *(f"line {k}" for k in range(7))]) for _ in range(rng.randint(1, 14))) for _ in range(80)]
    for i in range(25):                          # runs of any length, wherever they start
        start, n = rng.randint(0, 6), rng.randint(1, 9)
        texts.append("\n".join([*(f"own {i} {k}" for k in range(rng.randint(0, 4)))] + shared[start:start + n] + [f"end {i}"]))
    texts += [None, "", "\n\n\n", "same\n" * 7, "a\nb\nc\nx\na\nb\nc", "one very long line " * 20_000 + "\nb\nc"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a\nb\nc"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, border string, n int").repartition(4)
    found = remove_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_removed, r.kept_text) for r in found) == expected_rows(rows)


def test_headings_and_brackets_stay(spark):
    code = "def f():\n    g()\n    }\n  }\n}\n\nReferences\n\n"
    texts = [code + "first\nown\ntext", code.replace("g()", "h()") + "second\nother\ntext"]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert all(found[i].n_removed == 0 and found[i].kept_text == texts[i] for i in (0, 1))


def test_empty_table_and_refused_setting(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_lines(docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_lines(docs, run=2)
