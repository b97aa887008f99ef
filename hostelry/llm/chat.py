"""Conversations for training from reply trees.

Every message names the one it answers. Iterative self-joins follow replies from each leaf to
its root, doubling the distance each time; the branches of a conversation are ranked by their
mean score, and each chosen path becomes one formatted conversation.

The template writes a turn as ``<|role|>``, a new line, the text and ``<|/|>`` with a new
line. A backslash breaks control strings inside texts, and is itself doubled, so that the
texts can be read back exactly.

A null text or role counts as empty. Messages without a conversation belong to no path. A message whose parent is missing starts a path of its
own; messages that answer each other in a circle belong to none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import ensure_checkpoint_dir

END = "<|/|>\n"
ASSISTANT = "assistant"
#: An opening bracket followed by the rest of a control string, of this template or another.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|<SYS>|</SYS>)"


def escape_text(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(F.coalesce(role, F.lit("")), r"([\\<|>/])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def replies_in_order(turns: DataFrame, conv: str = "conv_id", order: str = "turn") -> DataFrame:
    """Messages of plain conversations, each answering the one before it. Rows of one turn
    number follow each other by role and text."""
    w = Window.partitionBy("conv").orderBy(F.col(order), "role", "text")
    numbered = turns.select(F.col(conv).alias("conv"), order, "role", "text").withColumn("node", F.row_number().over(w))
    return numbered.select(
        "conv", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def choose_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each conversation, by mean score and then
    smaller leaf: rows ``(conv, leaf, node, back)``, where ``back`` counts from the leaf.

    ``messages`` has ``conv``, ``node`` (unique within it), ``parent`` and ``score``."""
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("conv", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    present = nodes.select("conv", F.col("node").alias("parent"), F.lit(True).alias("found"))
    jumps = (
        nodes.join(present, ["conv", "parent"], "left")
        .join(nodes.groupBy("conv").agg(F.count("*").alias("size")), "conv")
        .select("conv", "size", "node", F.when(F.col("found"), F.col("parent")).alias("to"), "total", F.lit(1).cast("bigint").alias("steps"))
        .checkpoint()
    )
    leaves = jumps.join(jumps.select("conv", F.col("to").alias("node")), ["conv", "node"], "left_anti").select("conv", "node")
    # No path is longer than its conversation, so each conversation leaves the rounds once
    # the jumps have outgrown its size, and only long ones pay for many rounds.
    by_distance, at_root, reach = [], [], 1
    while True:
        at_root.append(jumps.where(F.col("to").isNull() & (F.col("size") <= reach)))
        jumps = jumps.where(F.col("size") > reach)
        if jumps.isEmpty():
            break
        going = jumps.where(F.col("to").isNotNull())
        by_distance.append(going.select("conv", "node", "to"))
        onward = jumps.select("conv", F.col("node").alias("to"), F.col("to").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further"))
        jumped = going.join(onward, ["conv", "to"]).select(
            "conv",
            "size",
            "node",
            F.col("next").alias("to"),
            (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("further")).alias("steps"),
        )
        jumps = jumps.where(F.col("to").isNull()).unionByName(jumped).checkpoint()
        reach *= 2
    best = Window.partitionBy("conv").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    chosen = (
        reduce(DataFrame.unionByName, at_root)
        .join(leaves, ["conv", "node"], "left_semi")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= branches)
    )
    paths = chosen.select("conv", "size", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("back")).checkpoint()
    for k, step in enumerate(by_distance):
        further = paths.where(F.col("size") > 1 << k).join(step, ["conv", "node"])
        paths = paths.unionByName(
            further.select("conv", "size", "leaf", F.col("to").alias("node"), (F.col("back") + (1 << k)).alias("back")).checkpoint()
        )
    return paths.drop("size")


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per path: ``conv``, ``leaf``, ``formatted`` and ``loss_spans``, the places of
    the assistant's texts in it (``start`` from 0, ``length``, in characters)."""
    body, role = escape_text(F.col("text")), escape_role(F.col("role"))
    header = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    turns = paths.join(messages.select("conv", "node", "role", "text"), ["conv", "node"]).select(
        "conv", "leaf", "back", header.alias("header"), body.alias("body"), (F.col("role") == ASSISTANT).alias("learn")
    )
    size = F.length("header") + F.length("body") + len(END)
    before = Window.partitionBy("conv", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("header"))
    turn = F.struct(
        (-F.col("back")).alias("place"),
        F.concat("header", "body", F.lit(END)).alias("written"),
        F.when(F.col("learn"), F.struct("start", F.length("body").alias("length"))).alias("span"),
    )
    gathered = placed.groupBy("conv", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "conv",
        "leaf",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    written = F.split(formatted, r"<\|/\|>\n")

    def turn(x: Column) -> Column:
        header_end = F.instr(x, "|>\n")
        return F.struct(
            unescape(F.substring(x, F.lit(3), header_end - 3)).alias("role"),
            unescape(F.substring(x, header_end + 3, F.length(x))).alias("text"),
        )

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def read_learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), ""
    )
