"""Chat formatting: every assistant reply becomes its own training example.

An example holds all turns up to and including one reply; only that reply's text lies under the
loss mask. Turns after the last reply (or a conversation without one) form a last example with an
empty mask, so that the formatted text carries every turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, and further control strings that a text must never contain raw.

    A turn reads ``start role middle text end``. Control strings have two characters or more and
    no line break.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.reserved)

    def _inside(self, run: str, more: str = "") -> str:
        firsts = "".join(re.escape(c) for c in sorted({c[0] for c in self.controls}))
        each = "|".join(f"(?<={re.escape(c[0])}){run}(?={more}{re.escape(c[1:])})" for c in self.controls)
        return f"(?<=[{firsts}])(?:{each})"

    def escape(self, text: Column) -> Column:
        r"""Put a backslash behind the first character of each control string: ``<\s>``.

        A string that already looks escaped gets one more backslash, so ``unescape`` restores all texts.
        """
        return F.regexp_replace(text, self._inside(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\", r"\\*"), "")


def format_replies(turns: DataFrame, template: ChatTemplate = ChatTemplate(), reply_role: str = "assistant") -> DataFrame:
    """Examples of all conversations: conv_id, example, n_turns, text, loss_start, loss_end.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The mask covers characters
    loss_start (from 0) up to, not including, loss_end of ``text``. Null roles and texts count as
    empty; turns are ordered by turn (null first), then role and text, and repeated rows stay. Rows
    with a null conv_id form one conversation. One conversation must fit in a task, as its longest
    example does.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), role.alias("role"), text.alias("text"), (role == reply_role).alias("reply"),
        F.concat(F.lit(template.start), template.escape(role), F.lit(template.middle)).alias("head"),
        template.escape(text).alias("body"),
    ))).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["reply"] | (i == last))
    examples = conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns"))
    target = F.element_at("turns", F.col("n_turns"))
    context = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("n_turns") - 1),
                    lambda t: F.concat(t["head"], t["body"], F.lit(template.end))), "")
    start = F.char_length("context") + F.char_length("target.head")
    return (
        examples.select("conv_id", "example", "n_turns", context.alias("context"), target.alias("target"))
        .select(
            "conv_id", "example", "n_turns",
            F.concat("context", "target.head", "target.body", F.lit(template.end)).alias("text"),
            start.alias("loss_start"),
            (start + F.when(F.col("target.reply"), F.char_length("target.body")).otherwise(0)).alias("loss_end"),
        )
    )


def read_back(examples: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digest of each conversation as its formatted examples carry it.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (all text under the masks, in order) and formatted_chars.
    """
    trained = template.unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    # The longest example holds every turn; only that one is taken apart.
    plain = F.replace(F.replace(F.replace(F.col("whole"), F.lit(template.start), F.lit("")),
                                F.lit(template.middle), F.lit("\n")), F.lit(template.end), F.lit("\n"))
    marks = F.char_length("whole") - F.char_length(F.replace(F.col("whole"), F.lit(template.end), F.lit("")))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "n_turns").alias("whole"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("example"), trained.alias("part")))),
                                     lambda x: x["part"]), "").alias("loss"),
            F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id", (marks / len(template.end)).cast("long").alias("n_turns"),
            F.sha2(template.unescape(plain), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
