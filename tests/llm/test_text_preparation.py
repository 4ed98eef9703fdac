"""The text-preparation operators against brute force, on small made-up rows:
nulls, empty texts, ties, repeated rows, extra columns and empty tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wordtide.llm import (byte_bpe, chat, exact_dedup, packing, quality_classifier,
                          quality_rules, secrets, simhash, substring_dedup)
from wordtide.llm.queries import SPLIT_PATTERN

# Extra columns are named like columns that the operators add.
DOCS = "doc_id long, text string, kept string, length int, bits string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(80))
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1] + " end", f"x y {passage} z", f"{passage} other", "", "   ", None, None, "the " * 120,
              "one line\nanother line\nthird\n" * 4, "A B\tc\x0b d e", " ".join(word() for _ in range(30_000))]
    return [*enumerate(texts), (None, texts[2]), (None, "no id"), (3, texts[3]), (3, "same id, other text")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, "b") for i, t in rows], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_statistics_equal_brute_force(docs, rows):
    def expected(text):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
        return len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(inside)

    got = quality_rules.statistics(docs, F.col("doc_id")).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((i, *expected(t)) for i, t in rows)


def test_rules_learn_a_threshold_and_keep_good_text(spark):
    # Poor texts are made up with signs after every word.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    data = [(i, " ".join(word() + ("#" if i % 4 == 0 else "") for _ in range(40)), "k", 1, "b") for i in range(400)]
    docs = spark.createDataFrame(data, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    rules = quality_rules.learn(docs, labels)
    kept = quality_rules.keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality_rules.learn(docs, labels.limit(0)) == []


def test_exact_copies(docs, rows, empty):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    for r in exact_dedup.find_copies(docs).collect():
        group = next(g for t, g in groups.items() if sha256(t.encode()).hexdigest() == r.text_sha256 and r.doc_id in g)
        best = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(group), r.doc_id == best)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


@pytest.mark.parametrize("crowded", [500, 2])
def test_close_pairs_equal_all_pairs(spark, crowded):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    bits = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for b in base for _ in range(12)} | {0, 1, 2**63}
    signed = np.array(sorted(bits), np.uint64).astype(np.int64).tolist()
    found = simhash.close_pairs(spark.createDataFrame([(b,) for b in signed], "bits long"), 2, crowded=crowded).collect()
    unsigned = lambda x: x & (2**64 - 1)
    assert ({frozenset((r.a, r.b)) for r in found}
            == {frozenset((a, b)) for a in signed for b in signed if a < b and (unsigned(a) ^ unsigned(b)).bit_count() <= 2})


def test_near_copies(docs, rows, empty):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.find_near_copies(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((i, f"{bits(t):016x}") for i, t in rows)
    by_id = {r.doc_id: r.component_id for r in found}
    assert by_id[25] == by_id[26] == 0 and by_id[30] == by_id[31] == by_id[32]
    groups = []                              # brute force: merge groups that any link joins
    for print_ in {bits(t) for _, t in rows}:
        linked = [g for g in groups if any((print_ ^ other).bit_count() <= 2 for other in g)]
        groups = [g for g in groups if g not in linked] + [{print_}.union(*linked)]
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert simhash.find_near_copies(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    last = 2**63 - 1
    first = {}
    for i, t in rows:
        words = (t or "").encode().split()
        for j in range(len(words) - 49):
            key = tuple(words[j:j + 50])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = Counter()
    for i, t in rows:
        words = (t or "").encode().split()
        gone = {k for j in range(len(words) - 49) if first[tuple(words[j:j + 50])] < (last if i is None else i) for k in range(j, j + 50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i, len(words), len(gone), sha256(kept).hexdigest()] += 1
    got = substring_dedup.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packing.pack(packing.token_pieces(docs, path, 256), 256).collect()
    tokenizer = Tokenizer.from_file(path)
    size = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    assert sum(r.length for r in placed) == sum(size(t) for _, t in rows)
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.02 * sum(ends.values()) / 256 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_sequences_hold_the_tokens(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, 256)
    found = packing.sequences(packed).collect()
    pieces = sorted((p.doc_id, p.start, s.ids[p.offset:p.offset + p.length]) for s in found for p in s.pieces if p.doc_id is not None)
    assert all(len(s.ids) == sum(p.length for p in s.pieces) <= 256 for s in found)
    tokenizer = Tokenizer.from_file(path)
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows if i not in (None, 3)}     # 3 names two texts
    assert {i: [x for own, _, ids in pieces if own == i for x in ids] for i in whole} == whole
    assert packing.sequences(packing.pack_documents(empty, path)).count() == 0


def test_byte_tokens_equal_the_library(docs, rows):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks, SPLIT_PATTERN)
    got = byte_bpe.decode(encoded, ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in got) == Counter((i, tuple(library.encode_ordinary(t or "")), t or "") for i, t in rows)
    encoder, rng = byte_bpe.WordEncoder(ranks, SPLIT_PATTERN), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "the", "é", " ", "  ", "\n", "1", "'s", ".", "漢", "😀"], k=rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    assert "".join(byte_bpe.decode_stream(library.encode_ordinary("漢😀é"), encoder.tokens)) == "漢😀é"


def test_secrets_are_found_and_masked(spark, empty):
    # The keys below are made up for this test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    docs = spark.createDataFrame([(1, f'use token = "{key}" here'), (2, f"commit {key} was merged"), (3, None), (4, "order 4929348385146306 was shipped")], "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    assert [len(found[i]) for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    texts = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert texts[1] == 'use token = "<secret>" here' and texts[3] is None and key in texts[2]
    assert secrets.find_secrets(empty).count() == 0


def test_named_values_of_any_length_and_signs_are_masked(spark):
    # The passwords and keys below are made up for this test.
    texts = {'password = "Summer2024!" # db': 'password = "<secret>" # db', "login with password: hunter2, then": "login with password: <secret>, then",
             '{"client_secret": "a.b-c.d9"}': '{"client_secret": "<secret>"}', "passphrase = 'correct horse battery staple'": "passphrase = '<secret>'",
             "https://host.example/?token=x7!kQ.93z&page=2": "https://host.example/?token=<secret>&page=2"}
    texts |= {t: t for t in ("author: Jane Miller", "password: required for all", "token = get_token()", "the client: we went")}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scanner = secrets.default_scanner(docs)
    assert {r.text: r.masked for r in docs.withColumn("masked", secrets.masked(F.col("text"), scanner)).collect()} == texts


def test_keys_right_after_a_name_are_judged_without_it(empty):
    # The key below is made up for this test.
    key, scanner = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", secrets.default_scanner(empty)
    for text, is_secret in ((f"api_key={key}", True), (f"https://host.example/?token={key}&page=2", True), (f"checksum={key}", False)):
        start = text.index(key)
        assert secrets.candidates(text) == [(start, start + len(key))]
        assert secrets.scan(text, scanner)[1] == [(start, start + len(key))] * is_secret


def test_classifier_on_held_out_documents(spark):
    # Good and poor texts are made up from different habits of writing.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [" ".join(word() if i % 3 else word().upper() + "!!" for _ in range(30)) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    got = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 601 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held) > 50


def test_best_branch_of_a_reply_tree(spark):
    # A made-up tree: 1 is answered by 2 and 3, and 3 by 4.
    rows = [("t", 1, None, 0.0, "user", "hi"), ("t", 2, 1, 0.1, "assistant", "poor"), ("t", 3, 1, 0.9, "assistant", "<|end|>\\ok"), ("t", 4, 3, 0.8, "user", None)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, score double, role string, text string")
    out = chat.format_conversations(messages)
    row = out.select("leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert [(r.leaf, [tuple(t) for t in r.turns], r.loss) for r in row] == [
        (4, [("user", "hi"), ("assistant", "<|end|>\\ok"), ("user", "")], "<|end|>\\ok")]
    assert chat.format_conversations(messages, branches=2).count() == 2


def test_long_chains_and_circles_of_replies(spark):
    # Made-up messages: one long chain, a short one, and two that answer each other.
    rows = [("long", i, i - 1 if i else None) for i in range(70)] + [("short", 5, None), ("short", 6, 5), ("circle", 1, 2), ("circle", 2, 1)]
    messages = spark.createDataFrame([(*r, 0.0) for r in rows], "tree string, id long, parent long, score double")
    found = {(r.tree, r.leaf, r.id, r.depth) for r in chat.best_paths(messages).collect()}
    assert found == {("long", 69, i, i + 1) for i in range(70)} | {("short", 6, 5, 1), ("short", 6, 6, 2)}


def test_control_strings_survive(spark):
    texts = ["\\<s>\\\\", "<\\s>", "<<s>>[[INST]", "a\\", "<|turn|>x<|text|>", "</s>[INST] ok [/INST]"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escaped(F.col("t")).alias("e")).withColumn("back", chat.unescaped(F.col("e"))).collect()
    assert all(r.t == r.back and not re.search("|".join(map(re.escape, chat.CONTROL)), r.e) for r in got)
