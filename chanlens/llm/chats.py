"""Conversations as training text, formatted and read back with column functions only.

A conversation's turns are collected, sorted and concatenated.  Neighbouring turns of one role
form one message.  Markers all begin with ``<|``; in roles and texts, every string that could
be read as a marker, of this template or of other common ones, gets a ``~`` after its first
character, and those that have some already get one more, so that reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, AGAIN, END = "<|start|>", "<|says|>", "<|again|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def formatted(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id, formatted, mask`` per conversation from ``conv_id, turn, role, text``.

    ``mask`` lists the stretches to learn, every text of ``learned_role``, as ``start`` and
    ``length`` in code points of ``formatted``.  Turns are ordered by number, then role and
    text; null roles and texts count as empty, and repeated rows as turns of their own.
    """
    said = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def part(turn: Column, at: Column) -> Column:
        """What stands before a turn's text, the text, and whether it is learned."""
        opening = F.concat(F.lit(START), escaped(turn["role"]), F.lit(SAYS))
        before = (F.when(at == 0, opening)
                  .when(F.get("turns", at - 1)["role"] == turn["role"], F.lit(AGAIN))
                  .otherwise(F.concat(F.lit(END), opening)))
        return F.struct(before.alias("before"), escaped(turn["text"]).alias("text"),
                        (turn["role"] == learned_role).alias("learned"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"])), "")
    return (chats.select("conv_id", F.transform("turns", part).alias("parts"))
            .select("conv_id", F.concat(text, F.lit(END)).alias("formatted"),
                    learned_stretches(F.col("parts")).alias("mask")))


def learned_stretches(parts: Column) -> Column:
    """Start and length of every learned text once all parts are joined."""
    def add(seen: Column, part: Column) -> Column:
        start = seen["length"] + F.length(part["before"])
        stretch = F.array(F.struct(start.alias("start"), F.length(part["text"]).alias("length")))
        return F.struct((start + F.length(part["text"])).alias("length"),
                        F.when(part["learned"], F.concat(seen["mask"], stretch))
                        .otherwise(seen["mask"]).alias("mask"))

    nothing = F.lit(None).cast("array<struct<start:int,length:int>>")
    empty = F.struct(F.lit(0).alias("length"), F.coalesce(nothing, F.array()).alias("mask"))
    return F.aggregate(parts, empty, add, lambda seen: seen["mask"])


def read_back(chats: DataFrame) -> DataFrame:
    """The original turns in order and the learned texts, from ``formatted`` and ``mask``."""
    def quoted(marker: str) -> str:
        return marker.replace("|", r"\|")

    def turns(message: Column) -> Column:
        role = unescaped(F.substring_index(message, SAYS, 1))
        body = F.substring_index(F.substring_index(message, SAYS, -1), END, 1)
        return F.transform(F.split(body, quoted(AGAIN)), lambda text: F.struct(
            role.alias("role"), unescaped(text).alias("text")))

    messages = F.split("formatted", quoted(START))
    messages = F.slice(messages, 2, F.size(messages))
    learned = F.transform("mask", lambda at: unescaped(
        F.substring(F.col("formatted"), at["start"] + 1, at["length"])))
    return chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        F.flatten(F.transform(messages, turns)).alias("turns"),
                        learned.alias("learned"))


def digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and summarise what came back.

    Counts and SHA-256 digests of all turns (role and text, a line break after each) and of
    the learned texts joined without anything between, for comparison with the source.
    """
    back = read_back(formatted(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
