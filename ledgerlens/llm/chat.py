"""Chat formatting: every conversation as one training text, with the parts to learn from marked.

Turns are collected per conversation and sorted; turns of one role that
follow each other share one role header; the parts are then concatenated.
The template marks each turn ``<|im_start|>role`` and a line break, its text,
and ``<|im_end|>``; ``<|im_sep|>`` stands between the texts of merged turns.
Control strings inside texts get a backslash behind their first character,
and backslashes are doubled, so a text can never pose as markup and reads
back exactly.  Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import once

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

# Strings that public chat models read as control tokens: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``conversation, formatted, parts``.

    ``parts`` cuts ``formatted`` into ``{text, learned}`` pieces: the loss mask
    covers exactly the assistant texts.  Turns are ordered by ``turn``, nulls
    first; equal numbers by role, then text, and repeated rows stay.  A null
    text is empty, a null role is the role ``''``, and null conversation ids
    form one conversation.  An empty table gives no rows; other columns are
    ignored.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))
    collected = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def part(text: Column, learned: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))

    def formatted_turn(said: Column, here: Column, i: Column) -> Column:
        continued = (i > 0) & F.coalesce(F.get(said, i - 1)["role"] == here["role"], F.lit(False))
        last = F.coalesce(F.get(said, i + 1)["role"] != here["role"], F.lit(True))
        # A line break ends the role, so one inside it is escaped too.
        header = F.concat(F.lit(START), F.replace(escape(here["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
        return F.array(part(F.when(continued, F.lit(NEXT)).otherwise(header)),
                       part(escape(here["text"]), here["role"] == LEARNED_ROLE),
                       part(F.when(last, F.lit(END)).otherwise(F.lit(""))))

    parts = F.flatten(once(F.col("said"), lambda said: F.transform(
        said, lambda here, i: formatted_turn(said, here, i))))
    return collected.select("conversation", parts.alias("parts")).select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("parts.text"), "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The original ``{role, text}`` turns, in order, read back from a formatted conversation."""

    def turns(block: Column) -> Column:
        # Up to the first line break that no backslash precedes.
        head = F.regexp_extract(block, r"(?s)\A((?:[^\\\n]|\\.)*+)\n", 1)
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>")
        return once(unescape(F.substr(head, F.lit(len(START) + 1))), lambda role: F.transform(
            texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the parts."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: unescape(p["text"])), "")
