"""Publishing landed files: one step, each file once, copies set aside. All files are made up."""

from __future__ import annotations

import pytest

from wordtide.plans import ingest

FIRST = {"d1/a": ["x y", "x"], "d1/b": ["z z new", ""], "d1/c": ["x y", "x"]}         # c repeats a
SECOND = {"d0/late": ["z", "other"], "d2/d": ["z z new", ""]}                         # d repeats b


def lines_of(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


@pytest.fixture()
def published(spark, scratch):
    path = f"{scratch}/published"
    totals = spark.sql("SELECT 'x' AS word, 5L AS n, TIMESTAMP'2026-01-01' AS last_seen")
    ingest.start_published(spark, path, totals, spark.sql("SELECT 4L AS n_unique, 2L AS n_tweets"))
    return path


def state(spark, path):
    totals = {r.word: r.n for r in ingest.published_totals(spark, path).collect()}
    return totals, {r.n_unique: r.n_tweets for r in ingest.published_histogram(spark, path).collect()}


def test_files_are_counted_once(spark, published):
    report = ingest.ingest_files(spark, published, lines_of(spark, FIRST))
    rows = {r.file_path: tuple(r)[1:] for r in report.collect()}
    # Distinct words: 4, 4 from before, then 2, 1 (a) and 2, 0 (b).
    assert rows == {"d1/a": (False, 2, 3, 1, 4, 3.0), "d1/b": (False, 2, 3, 2, 6, 2.0), "d1/c": (True, 2, 3, 0, 6, 2.0)}
    after = state(spark, published)
    assert after == ({"x": 7, "y": 1, "z": 2, "new": 1}, {4: 2, 2: 2, 1: 1, 0: 1})

    again = ingest.ingest_files(spark, published, lines_of(spark, FIRST))
    assert {r.file_path: tuple(r)[1:] for r in again.collect()} == rows
    assert state(spark, published) == after

    later = ingest.ingest_files(spark, published, lines_of(spark, FIRST | SECOND))
    assert later.count() == 5
    found = {r.file_path: r.same_as for r in ingest.handled_files(spark, published).collect()}
    assert found == {"d1/a": None, "d1/b": None, "d1/c": "d1/a", "d0/late": None, "d2/d": "d1/b"}
    assert state(spark, published) == ({"x": 7, "y": 1, "z": 3, "new": 1, "other": 1}, {4: 2, 2: 2, 1: 3, 0: 1})


def test_a_run_that_stops_before_publishing_changes_nothing(spark, published, monkeypatch):
    before = state(spark, published)
    with monkeypatch.context() as patched:
        patched.setattr(ingest, "_mark", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped between the writes")))
        with pytest.raises(OSError):
            ingest.ingest_files(spark, published, lines_of(spark, FIRST))
    assert state(spark, published) == before
    assert ingest.handled_files(spark, published).isEmpty()
    assert ingest.ingest_files(spark, published, lines_of(spark, FIRST)).count() == 3
    assert state(spark, published)[0]["x"] == 7


def test_no_files(spark, published):
    assert ingest.ingest_files(spark, published, lines_of(spark, {})).collect() == []
