"""Formatting reply trees as conversations for training.

Messages answer one another and so form trees. Self-joins that double the
distance they reach find every path from a root to a leaf in a logarithmic number
of steps; the best branches are chosen by score and written as one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.storage import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer a model; inside roles and texts they are broken up by a backslash.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>",
           "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def _inside_control() -> str:
    return "|".join(rf"(?<=\Q{c[0]}\E)(?=\Q{c[1:]}\E)" for c in CONTROL)


def escaped(text: Column) -> Column:
    """The text without control strings: backslashes are doubled, then one is put
    after the first character of each control string. `unescaped` reverses it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(_inside_control()), F.lit(r"\\"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"\\(\\?)"), F.lit("$1"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, id, depth) for the messages on the chosen paths of each tree.

    `messages` has tree, id, parent (null at a root) and score; ids are unique in
    their tree. Paths are ranked by the mean score of their messages, then by
    length, then by the smaller leaf id, and `branches` of them are chosen for each
    tree. A message whose parent is missing is a root. Messages that answer each
    other in a circle have no root, so they are on no path.
    """
    messages = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    far = saved(messages.join(parents, ["tree", "parent"], "left")
                .select("tree", "id", F.when(F.col("there"), F.col("parent")).alias("up"),
                        F.lit(1).cast("long").alias("depth"), F.col("score").cast("double").alias("total")), "replies")
    replied = far.where("up is not null").select("tree", F.col("up").alias("id")).distinct()
    largest = far.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    # Messages that have reached their root wait in `there`; only the others go on.
    there, under_way, steps = far.where("up is null"), far.where("up is not null"), []
    while len(steps) < largest.bit_length() and not under_way.isEmpty():
        steps.append(under_way.select("tree", "id", "up"))
        above = there.unionByName(under_way).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"), F.col("total").alias("extra"))
        moved = saved(under_way.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("extra")).alias("total")), "replies")
        there, under_way = there.unionByName(moved.where("up is null")), moved.where("up is not null")
    far = there
    rank = Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "id")
    leaves = far.join(replied, ["tree", "id"], "left_anti").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches)
    path = leaves.select("tree", F.col("id").alias("leaf"), "id")
    for step in steps:                       # reaches all distances up to twice the last one
        path = saved(path.unionByName(path.join(step, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"))), "path")
    return path.join(far.select("tree", "id", "depth"), ["tree", "id"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One text for each chosen path of each reply tree, with the assistant's part marked.

    `messages` has tree, id, parent, score, role and text; null roles and texts
    count as empty. Returns tree, leaf, formatted and loss_spans: start and length,
    in code points of `formatted`, of each assistant text.
    """
    rows = messages.select("tree", "id", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    rows = best_paths(messages, branches).join(rows, ["tree", "id"]).withColumn("head", F.concat(F.lit(TURN), "role", F.lit(TEXT)))
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("written", F.concat("head", "text", F.lit(END)))
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "written", "role", "start", F.length("text").alias("length"))))
    return (rows.groupBy("tree", "leaf").agg(turns.alias("turns")).select(
        "tree", "leaf", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turn = F.lit(rf"(?s)\Q{TURN}\E(.*?)\Q{TEXT}\E(.*?)\Q{END}\E")
    return F.transform(F.arrays_zip(F.regexp_extract_all(formatted, turn, F.lit(1)).alias("role"), F.regexp_extract_all(formatted, turn, F.lit(2)).alias("text")),
                       lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def as_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one path.

    Turns answer the turn before. Repeated turn numbers all stay, in the order of
    their role and text; null turns come first. A null conv_id is a conversation too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    id = F.row_number().over(order).cast("long")
    return (turns.select("conv_id", "role", "text", id.alias("id"))
            .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "id",
                    F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) and describe what can be read back."""
    back = format_conversations(as_messages(turns)).select(
        F.when(F.col("tree") != "", F.col("tree").cast("long")).alias("conv_id"), "formatted",
        read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
