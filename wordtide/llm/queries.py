"""The text-preparation operators applied to a folder of tables.

Each function takes (session, tables folder) and returns one row per document
or conversation, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import (byte_bpe, exact_dedup, line_dedup, packing, periodic_runs, quality_classifier, quality_rules,
                          secrets, simhash, substring_dedup)
from wordtide.sources.tables import read_table

#: How the byte-level vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the learned rules' verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.learn(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, rules).select("doc_id", *quality_rules.BASE_COUNTS, "base_failed", "kept")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one of its group of equal texts that stays."""
    found = exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.find_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", "fingerprint", "component_id")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret candidates and the spans judged to be secrets in every document."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), word_tokenizer(), capacity=2048)
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def word_tokenizer() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks, SPLIT_PATTERN, read_back=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels table."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_classifier.score(docs, quality_classifier.train(docs, read_table(spark, tables_dir, "labels")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place has."""
    found = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document: how many periodic runs it has, the longest one (of equals the
    first, then the shortest period), and digests of all runs and of the words left
    when each run keeps only one period."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = periodic_runs.find_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.col("text_sha256").alias("collapsed_sha256"))
