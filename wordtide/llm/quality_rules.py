"""Quality rules learned as a decision list over per-document text statistics.

The statistics and the finished rules are built-in Spark expressions. Learning
is sequential covering: a rule grows one threshold at a time on two thirds of
the labelled rows, is pruned on the other third, and the rows that it covers
are set aside before the next rule is grown.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import SEPARATORS, words
from wordtide.llm.storage import whole_text

WINDOW = 5          # words in a window whose repeats are counted
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = [*BASE_COUNTS, "n_capitals", "n_marks"]

#: What a learned rule may test: one count over another, 0 where the second is 0.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "copied_lines_per_word": ("n_dup_lines", "n_words"),
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.try_divide(*FEATURES[self.feature]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold


Rule = list[Condition]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def statistics(docs: DataFrame, *keep: Column) -> DataFrame:
    """Counts over each whole text, one row per row of `docs`, after the columns `keep`.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words inside a
    five-word window that occurs at least twice in the text), n_capitals (A-Z)
    and n_marks (exclamation and question marks). Null and empty texts count 0.
    """
    kept = F.struct(*keep).alias("kept")
    text = F.col("t")
    rows = docs.select(kept, whole_text().alias("t")).select("kept", "t", F.transform(words("t"), lambda word: F.xxhash64(word)).alias("w"))
    with_word = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, SEPARATORS, "") != "")
    rows = rows.select(
        "kept", F.size("w").cast("long").alias("n_words"),
        _without(text, SEPARATORS).cast("long").alias("word_chars"),
        (F.length("t") - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("t") - _without(text, CAPITALS)).cast("long").alias("n_capitals"),
        (F.length("t") - _without(text, "!?")).cast("long").alias("n_marks"),
        with_word.alias("lines"),
        # One hash for each window of five words, in order.
        F.when(F.size("w") >= WINDOW, F.transform(
            F.slice("w", F.lit(1), F.size("w") - WINDOW + 1),
            lambda first, i: F.xxhash64(first, *[F.get("w", i + k) for k in range(1, WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Only texts with a repeated window pay for sorting their windows.
    rows = rows.withColumns({
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "ranked": F.when(F.size("windows") > F.size(F.array_distinct("windows")),
                         F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))})
    same = lambda x, j: F.coalesce(F.get("ranked", j)["h"] == x["h"], F.lit(False))
    rows = rows.withColumn("starts", F.sort_array(F.transform(
        F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.select("kept.*", *[c for c in COUNTS if c != "n_repeat_words"],
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_rules: int = 8,
          precision: float = 0.95) -> list[Rule]:
    """Rules that mark poor documents, in order, from labels (doc_id, quality 0 or 1).

    At most `max_rows` labelled documents are used, chosen by a hash of their id,
    so the rows that reach the driver are a fixed number of narrow statistics. A
    rule must find poor documents with `precision` on rows it was not grown on.
    Ids labelled twice take the lower label. Without labels there are no rules.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # An id may stand for many rows, so the limit holds for the rows too.
    found = sorted(statistics(labelled, F.col("doc_id"), F.col("quality")).limit(max_rows).collect())
    found = [r for r in found if r.n_words >= 10 and 5 * r.n_repeat_words <= r.n_words]
    if not found:
        return []
    raw = {c: np.array([r[c] for r in found], float) for c in COUNTS}
    rows = {}
    for name, (over, under) in FEATURES.items():
        rows[name] = np.divide(raw[over], raw[under], out=np.zeros(len(found)), where=raw[under] > 0)
    return cover(rows, np.array([r.quality == 0 for r in found]), max_rules, precision)


def cover(rows: dict[str, np.ndarray], poor: np.ndarray, max_rules: int, precision: float) -> list[Rule]:
    """Sequential covering: grow, prune, keep if precise, set the covered rows aside."""
    growing = np.arange(len(poor)) % 3 != 0
    left = np.ones(len(poor), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and (left & poor & growing).any():
        rule = _prune(_grow(rows, poor, left & growing), rows, poor, left & ~growing)
        hit = _matches(rule, rows) & left
        check = hit & ~growing
        if not rule or (hit & poor).sum() < 5 or not check.any() or poor[check].mean() < precision or poor[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _matches(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    hit = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, use: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until no good row is covered."""
    rule: Rule = []
    while len(rule) < 3 and (use & ~poor).any():
        before = np.log2(poor[use].mean())
        best, gain = None, 1e-9
        for feature, values in rows.items():
            cuts = np.unique(np.quantile(values[use], np.linspace(0, 1, 65)))
            for condition in (Condition(feature, above, float(c)) for c in (cuts[1:] + cuts[:-1]) / 2 for above in (True, False)):
                hit = condition.holds(rows) & use
                bad = (hit & poor).sum()
                if bad and (g := bad * (np.log2(bad / hit.sum()) - before)) > gain:
                    best, gain = condition, g
        if best is None:
            break
        rule.append(best)
        use = use & best.holds(rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], poor: np.ndarray, use: np.ndarray) -> Rule:
    """The shortest beginning of the rule that is worth most on rows not used to grow it."""
    def worth(length: int) -> float:
        hit = _matches(rule[:length], rows) & use
        return (2 * poor[hit].mean() - 1) if hit.any() else -1.0

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 3), -n))] if rule else rule


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression: true keeps the document."""
    out = F.when(base_failed(), False)
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        out = out.when(test, False)
    return out.otherwise(True)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, the counts, base_failed and kept for each row of `docs`."""
    return (statistics(docs, F.col("doc_id"))
            .withColumns({"base_failed": base_failed(), "kept": verdict(rules)}))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    judged = statistics(docs, F.struct(*docs.columns).alias("row")).withColumn("at", F.monotonically_increasing_id())
    # Naming the non-deterministic column keeps the test above the statistics; moved
    # below, it would compute them again for each mention of a count.
    judged = judged.where(verdict(rules) & (F.col("at") >= 0))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
