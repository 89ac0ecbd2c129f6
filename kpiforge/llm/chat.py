"""Chat formatting: one training text per conversation, with the parts that carry loss.

Turns are sorted by turn, role and text. Neighbours of one role share a header and are
parted by a mark. Marks start with ``<|``, which texts and roles carry escaped, so the
formatted text gives back every turn. Null roles and texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments`` (text, loss) in order.

    The segments joined are the formatted text; those with ``loss`` are the assistant's texts.
    """
    clean = lambda name: escape(F.coalesce(F.col(name), F.lit("")))
    turn = F.struct("turn", clean("role").alias("role"), clean("text").alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(item: Column, place: Column) -> Column:
        merged = F.get(F.col("turns"), place - 1)["role"] == item["role"]
        close = F.when(place == 0, "").otherwise(END)
        head = F.when(merged, F.lit(NEXT)).otherwise(F.concat(close, F.lit(START), item["role"], F.lit(BODY)))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(item["text"].alias("text"), (item["role"] == "assistant").alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (
        sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def parse_formatted(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, BODY, 1)
        body = F.regexp_replace(F.substring_index(block, BODY, -1), r"<\|end\|>$", "")
        return F.transform(
            F.split(body, r"<\|next\|>"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and the loss text read back from the output."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", parse_formatted(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
