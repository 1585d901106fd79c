"""Conversation repair: the cheapest edits that leave turns in a legal order.

A legal conversation is empty, or holds an optional system turn and then user and
assistant turns by turns, an assistant's last.  Edits keep a turn, give it the role
``user`` or ``assistant``, delete it, or insert an empty turn; ``COSTS`` states what
each costs.  Blank and repeated turns have to go, and a truncated one that stays
costs ``TRUNCATED_COST`` more.

A turn matters to the search only by its symbol: its role and fault.  One turn moves
a conversation between four states (nothing yet, after a system, user or assistant
turn), which makes it a min-plus matrix of costs and edits.  Equal neighbours form a
run, and a run advances through binary powers of its matrix.  These are computed once
a task.  A pass from the end finds the least cost from each state on, and a pass from
the start then unrolls the choices.

Texts are never handed to Python, which sees a symbol a turn.  A conversation is one
record, so its turns must fit into one row.

Defined results: turns without a number come first, and turns of equal number go by
role and text.  A missing role or text is the empty one.  A turn without a
conversation belongs to the conversation null.  Where several edits cost the same,
their initials decide, the smallest text first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}    # keep, change the role, delete, insert
TRUNCATED_COST = 1

# The state that a turn of each role leads to: from nothing yet, after a system, a user and an assistant turn.
STATES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETED = ("", "II", "I", "")             # what completes a conversation that ends in each state
ROLES = {"u": "user", "a": "assistant"}     # the roles that edits give
GONE = "x"                                  # the symbol of a turn that has to go

LONGEST_POWER = 12                          # longer runs repeat the power for 4,096 turns
PLAN = "cost long, audit string, rows array<int>, roles array<string>"


# Search --------------------------------------------------------------------------

def turn_matrix(symbol: str) -> list[dict[int, tuple[int, str]]]:
    """Cost and edits that take one turn from each state to each other; inserts come before the turn."""
    matrix = []
    for state in range(len(STATES)):
        row, inserts = {}, ""
        for _ in range(len(STATES) - 1):
            follows = STATES[state]
            given = next(role for role in follows if role in ROLES)
            options = [("D", 0, state)]
            if symbol != GONE:
                extra = TRUNCATED_COST if symbol.isupper() else 0
                options.append(("R", extra, follows[given]))
                if symbol.lower() in follows:
                    options.append(("K", extra, follows[symbol.lower()]))
            for edit, extra, end in options:
                found = (len(inserts) * COSTS["I"] + COSTS[edit] + extra, inserts + edit)
                row[end] = min(row.get(end, found), found)
            state, inserts = follows[given], inserts + "I"
        matrix.append(row)
    return matrix


def after(first: list[dict], second: list[dict]) -> list[dict]:
    """The min-plus product: both stretches of turns, one after the other.

    Edits of equal cost over the same turns differ before either ends, as every
    stretch ends in a turn's own edit.  So the smaller text stays the smaller one
    whatever follows.
    """
    product = []
    for moves in first:
        row = {}
        for middle, (cost, edits) in moves.items():
            for end, (more, rest) in second[middle].items():
                found = (cost + more, edits + rest)
                row[end] = min(row.get(end, found), found)
        product.append(row)
    return product


def cheapest_edits(symbols: str, powers: dict[str, list]) -> tuple[int, str]:
    """Least cost of the edits that repair ``symbols``, and their initials; ``powers`` is filled as needed."""
    stretches = []
    for symbol, run in groupby(symbols):
        left = sum(1 for _ in run)
        known = powers.setdefault(symbol, [turn_matrix(symbol)])
        while left:
            power = min(left.bit_length() - 1, LONGEST_POWER)
            while len(known) <= power:
                known.append(after(known[-1], known[-1]))
            stretches.append(known[power])
            left -= 1 << power
    to_go = [len(inserts) * COSTS["I"] for inserts in COMPLETED]
    choices = []
    for matrix in reversed(stretches):
        best = [min((cost + to_go[end], edits, end) for end, (cost, edits) in moves.items()) for moves in matrix]
        choices.append(best)
        to_go = [cost for cost, _, _ in best]
    state, audit = 0, []
    for best in reversed(choices):
        _, edits, state = best[state]
        audit.append(edits)
    return to_go[0], "".join(audit) + COMPLETED[state]


def repaired_turns(symbols: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """Of each turn that an audit leaves: the row it comes from, if any, and the role it gets, if a new one."""
    rows, roles, at, state = [], [], 0, 0
    for edit in audit:
        if edit != "D":
            role = symbols[at].lower() if edit == "K" else next(r for r in STATES[state] if r in ROLES)
            rows.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else ROLES[role])
            state = STATES[state][role]
        at += edit != "I"
    return rows, roles


def plan_repairs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    powers: dict[str, list] = {}
    for batch in batches:
        found = {}
        for symbols in batch.unique():
            cost, audit = cheapest_edits(symbols, powers)
            found[symbols] = (cost, audit, *repaired_turns(symbols, audit))
        yield pd.DataFrame([found[symbols] for symbols in batch], columns=["cost", "audit", "rows", "roles"])


# Conversations -------------------------------------------------------------------

def turn_fault(text: Column, times: Column) -> Column:
    """A turn's first fault, or null: blank, duplicate (``times`` so far above one) or truncated."""
    said = F.rtrim(text, F.lit(BLANK))
    return (F.when(said == "", "blank").when(times > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))


def turn_symbol(turn: Column) -> Column:
    initial = F.left(turn["role"], F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(turn["fault"].isin("blank", "duplicate"), GONE)
            .when(turn["fault"] == "truncated", F.upper(known)).otherwise(known))


def gather_conversations(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str) -> DataFrame:
    """One row a conversation with its ``turns`` in order: number, role, text and fault.

    Rows meet by conversation once; counting repeats and gathering both use that order.
    """
    rows = turns.select(F.col(conversation).alias("key"), F.col(turn).cast("long").alias("at"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")], F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).alias("key"), F.lit(False).alias("said")).distinct(),
                                allowMissingColumns=True)
    alike = Window.partitionBy("key", "role", "text").orderBy("at")
    judged = (rows.repartition("key").withColumn("times", F.row_number().over(alike))
              .withColumn("fault", turn_fault(F.col("text"), F.col("times"))))
    ordered = F.sort_array(F.collect_list(F.when(F.col("said"), F.struct("at", "role", "text", "times", "fault"))))
    return judged.groupBy("key").agg(ordered.alias("turns"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                         conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Each conversation's faults, its cheapest edits and its repaired turns.

    ``conversations`` may name conversations that have no turns left; they count as empty.

    Columns: the conversation; ``gaps`` (numbers missing between the first and last turn);
    turns found ``blank``, ``duplicate`` and ``truncated``; ``illegal`` neighbours of roles;
    ``cost`` and ``audit`` (the edits' initials in order); ``repaired`` (array of role and text).
    """
    gathered = gather_conversations(turns, conversations, conversation, turn)
    numbers = F.filter(F.transform("turns", lambda x: x["at"]), lambda n: n.isNotNull())
    initials = F.transform("turns", lambda x: F.left(x["role"], F.lit(1)))
    neighbours = F.zip_with(F.slice(initials, F.lit(1), F.greatest(F.size(initials) - 1, F.lit(0))),
                            F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    count = lambda fault: F.size(F.filter("turns", lambda x: x["fault"] == fault)).cast("long").alias(fault)
    plan = F.pandas_udf(plan_repairs, PLAN)
    planned = gathered.select(
        F.col("key").alias(conversation), "turns",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        plan(F.array_join(F.transform("turns", turn_symbol), "")).alias("plan"))
    kept = F.zip_with("plan.rows", "plan.roles", lambda row, role: F.struct(
        F.coalesce(role, F.col("turns")[row]["role"]).alias("role"),
        F.coalesce(F.col("turns")[row]["text"], F.lit("")).alias("text")))
    return planned.select(conversation, "gaps", "blank", "duplicate", "truncated", "illegal",
                          "plan.cost", "plan.audit", kept.alias("repaired"))
