"""Preference pairs for training: one prompt and two completions with loss masks.

Of a chosen and a rejected conversation, the longest common prefix of turns is the
prompt and is rendered once.  What follows on either side is rendered as a
completion; its mask lists the stretches that count for the loss, which are the
assistant's words and the mark that ends them.

Everything works row by row on DataFrame functions.  A conversation is one record,
so its turns must fit into one row.

Defined results: equal conversations, or null ones, have empty completions and
masks.  A turn's missing role is ``user``, its missing text the empty one.
The two template marks are broken up inside texts and roles, and a role's line
breaks become spaces, so that no turn can end itself or begin another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_RENDERED = "struct<text:string,mask:array<struct<start:int,end:int>>>"


def gather_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row a conversation, its ``turns`` in order; turns of no conversation are left out."""
    rows = turns.where(F.col(conversation).isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("at"), "role", "text")))
    return rows.groupBy(conversation).agg(
        F.transform(ordered, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def clean_turns(turns: Column) -> Column:
    safe = lambda text: F.regexp_replace(text, r"<(\|im_(?:start|end)\|>)", "< $1")
    role = lambda x: F.translate(F.coalesce(x["role"], F.lit("user")), "\r\n", "  ")
    return F.coalesce(F.transform(turns, lambda x: F.struct(safe(role(x)).alias("role"),
                                                            safe(F.coalesce(x["text"], F.lit(""))).alias("text"))),
                      F.array().cast(f"array<{TURN}>"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations share from their start."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    differing = F.array_position(same, False)
    return F.when(differing > 0, differing - 1).otherwise(F.size(same)).cast("int")


def render(turns: Column) -> Column:
    """Turns in the chat template, with the stretches of it that an assistant writes."""

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(done["text"], F.lit(OPEN), turn["role"], F.lit("\n"))
        body = F.concat(head, turn["text"], F.lit(CLOSE))
        written = F.array(F.struct(F.char_length(head).alias("start"), F.char_length(body).alias("end")))
        return F.struct(F.concat(body, F.lit("\n")).alias("text"),
                        F.when(turn["role"] == "assistant", F.concat(done["mask"], written)).otherwise(done["mask"]).alias("mask"))

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.array().alias("mask")).cast(_RENDERED), add)


def format_preferences(pairs: DataFrame, key: str, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``key``, prompt, completions and masks of each pair of conversations (arrays of role and text)."""
    cleaned = pairs.select(F.col(key), clean_turns(F.col(chosen)).alias("a"), clean_turns(F.col(rejected)).alias("b"))
    cut = cleaned.withColumn("shared", common_turns(F.col("a"), F.col("b")))
    after = lambda side: render(F.slice(side, F.col("shared") + 1, F.size(side)))
    return (cut.select(key, F.col("shared").alias("prompt_turns"), render(F.slice("a", F.lit(1), F.col("shared")))["text"].alias("prompt"),
                       after("a").alias("chosen"), after("b").alias("rejected"))
            .select(key, "prompt_turns", "prompt", F.col("chosen.text").alias("chosen"), F.col("chosen.mask").alias("chosen_mask"),
                    F.col("rejected.text").alias("rejected"), F.col("rejected.mask").alias("rejected_mask")))
