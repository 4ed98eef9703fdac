"""Grouping the spelling variants of a vocabulary.

The vocabulary is a trie kept as tables of edges, its nodes named by a hash of their
prefix. Every word walks the trie with one edit allowed: a state is a word, how far it
has been read, and the node reached. Each level joins all states with the edges that
spell the next letters of their words, twice as many letters as on the level before,
until a state reaches the end of a word.

Edges and steps have a row for each letter of the vocabulary, but Spark takes their size
from the file of words they are made from. The joins therefore ask for a sort-merge join,
or Spark would send tables of gigabytes to every task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import saved, whole_text

LETTERS = "A-Za-zÀ-ÿ"
END = "$"                                    # closes each word, and is no letter
FIRST_LETTERS = 4                            # that must agree after an edit, on the first level


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(doc_id, word) for each maximal run of at least `min_length` Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(whole_text(), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase))


def _node(word: Column, depth: Column) -> Column:
    return F.xxhash64(F.substring(word, F.lit(1), depth))


def _label(word: Column, start: Column, letters: int) -> Column:
    return F.xxhash64(F.substring(word, start + 1, F.lit(letters)))


def _at_each_letter(words: DataFrame, make: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """For each word (closed by END) and each place in it, what `make` gives for (word, place)."""
    word = F.concat("word", F.lit(END))
    row = lambda at: F.struct(at.alias("at"), *[f(word, at).alias(name) for name, f in make.items()])
    return words.select("word", F.explode(F.transform(F.sequence(F.lit(0), F.length("word")), row)).alias("x")).select("word", "x.*")


def _edges(words: DataFrame, letters: int) -> DataFrame:
    """All steps of `letters` letters (or up to a word's end) from any node of the trie."""
    return _at_each_letter(words, {
        "node": _node, "label": lambda w, at: _label(w, at, letters), "next": lambda w, at: _node(w, at + letters),
    }).select("node", "label", "next").distinct()


def _edits(words: DataFrame, letters: int) -> DataFrame:
    """States after one edit and the `letters` letters behind it: word, at, node.

    A replaced letter is looked for from the smaller letter's side only, and an extra one
    from the shorter word, so each pair of words comes up once.
    """
    letter = lambda w, at: F.substring(w, at + 1, F.lit(1))
    steps = _at_each_letter(words, {
        "node": _node, "other": letter, "label": lambda w, at: _label(w, at + 1, letters),
        "next": lambda w, at: _node(w, at + 1 + letters),
    }).where(F.col("other") != END).select("node", "label", "other", "next").distinct()
    own = _at_each_letter(words, {
        "node": _node, "letter": letter,
        "ways": lambda w, at: F.array(
            F.struct(_label(w, at + 1, letters).alias("label"), (at + 1 + letters).alias("after"), F.lit(True).alias("replaced")),
            F.struct(_label(w, at, letters).alias("label"), (at + letters).alias("after"), F.lit(False).alias("replaced")))})
    own = own.select("word", "node", "letter", F.explode("ways").alias("way")).select("word", "node", "letter", "way.*")
    wanted = F.when(F.col("replaced"), (F.col("letter") != END) & (F.col("other") > F.col("letter"))).otherwise(
        F.col("other") != F.col("letter"))       # of equal letters in a row, only the last counts as the extra one
    return own.join(steps.hint("merge"), ["node", "label"]).where(wanted).select("word", F.col("after").alias("at"), F.col("next").alias("node"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for any two different `words` one inserted, deleted or replaced letter
    apart, both ways round. The words must be distinct and not null."""
    words = words.select("word")
    closed = F.length("word") + 1
    states, letters, ended = saved(_edits(words, FIRST_LETTERS), "frontier"), FIRST_LETTERS, []
    while True:
        ended.append(states.where(F.col("at") >= closed).select("word", "node"))
        states = states.where(F.col("at") < closed)
        if states.isEmpty():
            break
        letters *= 2
        own = states.withColumn("label", _label(F.concat("word", F.lit(END)), F.col("at"), letters))
        states = saved(own.join(_edges(words, letters).hint("merge"), ["node", "label"]).select(
            "word", (F.col("at") + letters).alias("at"), F.col("next").alias("node")), "frontier")
    ends = words.select(F.col("word").alias("near"), F.xxhash64(F.concat("word", F.lit(END))).alias("node"))
    pairs = reduce(DataFrame.union, ended).join(ends, "node").where(F.levenshtein("word", "near", 1) == 1)
    return saved(pairs.select("word", "near"), "near-words").transform(
        lambda found: found.union(found.select("near", "word")))


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The spelling variants among the words of a table with one row for each occurrence.

    Counts are taken over all rows; words under `min_length` letters or `min_count`
    occurrences are left out, and so are nulls. A word's form is the most frequent word one
    letter apart (of equals the first in code-point order), if it occurs at least `times` as
    often. Returns word, form, root (where following forms ends; the word itself without
    one), n, n_near (words one letter apart) and form_n.
    """
    counts = saved(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "vocabulary")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    has_form = F.col("n") * times <= -F.col("best.less")
    found = saved(counts.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:                                  # each turn doubles how many forms are followed
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        steps = longer.select("word", "root")
        if longer.where("further is not null").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
