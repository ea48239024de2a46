"""Chat formatting: one training text per conversation, with the spans that bear loss.

A formatted conversation is a row of blocks ``<|turn|>role<|text|>text<|end|>``.
Neighbouring turns of one role share a block and are parted by ``<|more|>``,
so the original turns can be read back.  Control strings inside roles and
texts, also those of other common templates, get a backslash after their
first character; one that has backslashes there already gets one more.
All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# What could be read as a control string: <| or <s> </s> [INST] [/INST], with any number of backslashes inside.
_FIRST, _REST = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Add a backslash to each control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def format_conversations(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted (text), loss (array of start, end).

    Turns are ordered by turn, role and text, so ties and repeated rows have a
    fixed place and none is dropped.  NULL roles and texts are empty.  Rows
    without a conversation id form one conversation.  ``loss`` holds the
    spans of the texts of ``loss_role`` in code points, end exclusive.  A
    conversation is one output row, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Each turn with the role before it and whether another turn of its role follows.
    size = F.size("turns")
    steps = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["role"].alias("role"),
            F.when((i > 0) & (F.get("turns", i - 1)["role"] == t["role"]), F.lit(MORE)).otherwise(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).alias("head"),
            escape(t["text"]).alias("body"),
            F.when((i < size - 1) & (F.get("turns", i + 1)["role"] == t["role"]), F.lit("")).otherwise(F.lit(END)).alias("tail"),
        ),
    )
    formed = turns.select("conv_id", steps.alias("steps"))
    formatted = F.array_join(F.transform("steps", lambda s: F.concat(s["head"], s["body"], s["tail"])), "")
    spans = F.aggregate(
        "steps",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + F.length(s["head"]) + F.length(s["body"]) + F.length(s["tail"])).alias("at"),
            F.when(
                s["role"] == loss_role,
                F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(s["head"])).alias("start"), (a["at"] + F.length(s["head"]) + F.length(s["body"])).alias("end")))),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
    )["spans"]
    return formed.select("conv_id", formatted.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def of_block(block: Column) -> Column:
        cut = F.split(block, r"<\|text\|>", 2)
        role = unescape(F.substring(F.get(cut, F.lit(0)), len(TURN) + 1, F.length(block)))
        return F.transform(F.split(F.get(cut, F.lit(1)), r"<\|more\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, in order, nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
