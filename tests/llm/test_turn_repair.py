"""Repair of conversations, against a search over every sequence of edits. All turns are made up."""

import heapq
import itertools
import random
import re

import pytest

from farebox.llm import turn_repair

PREFIX = re.compile(r"s?(ua)*u?")
LEGAL = re.compile(r"(s?(ua)+)?")


def plain_repair(symbols, seen=lambda roles: roles):
    """Cheapest edits by Dijkstra's search over (turns read, roles so far); equal costs go by the edits' text.

    ``seen`` tells which sequences of roles count as the same place.
    """
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(symbols) and LEGAL.fullmatch(roles):
            return cost, audit
        if (at, seen(roles)) in done or len(roles) > len(symbols) + 3 or not PREFIX.fullmatch(roles):
            continue
        done.add((at, seen(roles)))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(symbols):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if symbols[at] != "x":
                extra = symbols[at].isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + symbols[at].lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + role))


def test_edits_match_a_search_over_all_edits():
    powers = {}
    rng = random.Random(7)
    short = ["".join(x) for length in range(4) for x in itertools.product("suaoUAx", repeat=length)]
    for symbols in short + ["".join(rng.choices("suaoSUAOx", k=5)) for _ in range(60)]:
        assert turn_repair.cheapest_edits(symbols, powers) == plain_repair(symbols), symbols


@pytest.mark.parametrize("longest", [1, 3, 12])
def test_long_runs_cost_the_same_whatever_the_powers(monkeypatch, longest):
    monkeypatch.setattr(turn_repair, "LONGEST_POWER", longest)
    for symbols in ("u" * 37, "s" + "a" * 20 + "U" * 9, "x" * 50 + "ua", "ua" * 30):
        assert turn_repair.cheapest_edits(symbols, {}) == plain_repair(symbols, seen=lambda roles: roles[-1:])
    cost, audit = turn_repair.cheapest_edits("u" * 100_001, {})
    assert (cost, len(audit.replace("I", ""))) == (100_002, 100_001)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", "cut sho"), (2, 2, "assistant", " \n\t"),
        (3, None, "user", None), (3, 5, None, "Who?"), (None, 1, "assistant", "Yes. "),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", turns_clash())
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_conversations(turns, ids).collect()}
    assert found[1] == (1, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")])
    assert found[2] == (0, 1, 1, 1, 2, 7, "KDKD", [("user", "One."), ("assistant", "cut sho")])
    assert found[3] == (0, 1, 0, 0, 1, 6, "DD", [])
    assert found[4] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Yes. ")])
    assert len(found) == 5


def turns_clash():
    from pyspark.sql import functions as F
    return F.lit("a column named like an internal one")


def test_no_turns_and_very_long_texts(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_conversations(empty).count() == 0
    long = spark.createDataFrame([(1, 0, "user", "word " * 400_000 + "end." + " " * 400_000), (1, 1, "assistant", ".")], empty.schema)
    row = turn_repair.repair_conversations(long).first()
    assert (row["truncated"], row["audit"]) == (0, "KK")
