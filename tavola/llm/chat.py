"""Chat formatting: conversations as training text, in column expressions only.

A conversation's turns are collected and sorted, neighbouring turns of one role merge into one
message, and everything is joined into one string::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    reply<|im_end|>

A text that spells such a mark gets a backslash after its ``<``, so it can't end its message; reading
removes one backslash again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One training text for each conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Null texts and roles count as empty;
    turns of equal number are sorted by role, then text, null numbers first; repeated rows stay.
    Rows without ``conv_id`` form one conversation.

    Returns ``conv_id``, ``formatted`` and ``pieces``, the same text cut where the loss mask changes:
    ``learn`` is true for texts of the ``learned`` roles and false for marks and other texts.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(x: Column, i: Column) -> Column:
        goes_on = x["role"] == F.get("turns", i + 1)["role"]
        opening = F.when(x["role"] == F.get("turns", i - 1)["role"], SEPARATOR).otherwise(
            F.concat(F.lit(START), F.url_encode(x["role"]), F.lit("\n"))
        )
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learn"))
        return F.array(
            mark(opening), F.struct(escape(x["text"]).alias("text"), x["role"].isin(*learned).alias("learn")),
            mark(F.when(goes_on, "").otherwise(END)),
        )

    cut = chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns, ``role`` and ``text``, of a formatted conversation."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda message: message != "")

    def message_turns(message: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substr(message, F.lit(len(START) + 1)), "\n", 1))
        body = F.substr(message, F.locate("\n", message) + 1)
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, message_turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, all taken from the formatted output."""
    learned = F.array_join(F.transform(F.filter("pieces", lambda x: x["learn"]), lambda x: unescape(x["text"])), "")
    said = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
