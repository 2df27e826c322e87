"""Chat formatting: a declarative template turns conversations into marked text with loss flags.

A finite-state machine over the roles checks the order of turns. Every turn
becomes segments: markup, which is never learned from, and the turn's text,
learned from where the template says so. Control strings inside texts are
escaped reversibly, so a formatted conversation always parses back to exactly
the turns it was made of.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, the roles whose texts carry loss, and which role may follow which ('' is the start)."""
    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    learned: tuple = ("assistant",)
    follows: dict = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple = ("assistant",)


def escape(text: Column) -> Column:
    """Put a backslash more between '<' and '|', so that no control string is left in the text."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the machine: the state is the last role, or 'x' once a turn was out of place."""
    def step(state: Column, turn: Column) -> Column:
        out = F.lit("x")
        for role, then in template.follows.items():
            out = F.when((state == role) & turn["role"].isin(*then), turn["role"]).otherwise(out)
        return out
    return F.aggregate(turns, F.lit(""), step).isin(*template.last)


def format_chats(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` of (text, loss), ``formatted``, ``in_order``.

    Takes rows of conv_id, turn, role, text in any order; turns with equal
    numbers are ordered by role and text, and each repeated row is a turn of its
    own. Null roles and texts count as empty. Conversations whose turns are out
    of order are formatted all the same and marked by ``in_order``. Rows without
    a conv_id form one conversation. A conversation is one training text and has
    to fit in a row.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 text_or_empty().alias("text"))))
    marked = lambda t: F.array(
        F.struct(F.concat(F.lit(template.open), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.close + "\n").alias("text"), F.lit(False).alias("loss")))
    grouped = rows.groupBy("conv_id").agg(turns.alias("turns"))
    segments = grouped.select("conv_id", _in_order(F.col("turns"), template).alias("in_order"),
                              F.flatten(F.transform("turns", marked)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, as an array of (role, text), that a formatted conversation was made of."""
    literal = r"\Q" + template.open + r"\E"
    ends = len(template.close) + 1

    def turn(part: Column) -> Column:
        name = F.substring_index(part, "\n", 1)
        size = F.char_length(part) - F.char_length(name) - 1 - ends
        return F.struct(F.url_decode(name).alias("role"),
                        unescape(F.substring(part, F.char_length(name) + 2, size)).alias("text"))
    parts = F.split(formatted, literal)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and describe them by what is read back from the formatted output."""
    chats = format_chats(rows, template)
    turns = parse_chats(F.col("formatted"), template)
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")
