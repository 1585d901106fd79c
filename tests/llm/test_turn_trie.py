"""The trie of conversation prefixes against one made of plain dictionaries. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from farebox.llm import turn_trie
from farebox.llm.scratch import stored

SCHEMA = "conv_id long, turn long, role string, text string, path string"     # a column named like an internal one


def plain_trie(conversations):
    """Node (smallest conversation, depth) -> the rest of its row, from {conversation: turns}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    children = {node: [other for other in below(node) if len(other) == len(node) + 1] for node in members}
    saving = lambda node: (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    out = {}
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in ids if tuple(conversations[c]) == node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[other] for other in below(node)), sum(map(saving, below(node))),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(spark, rows, ids):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    paths = stored(turn_trie.conversation_paths(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")), "paths")
    digests = {r["prefix"]: r["ends_sha256"] for r in turn_trie.end_digests(paths).collect()}
    nodes = turn_trie.prefix_trie(paths).collect()
    assert len({(r["conv_id"], r["depth"]) for r in nodes}) == len(nodes)
    return {(r["conv_id"], r["depth"]): (*tuple(r)[2:7], digests.get(r["prefix"], hashlib.sha256().hexdigest())) for r in nodes}


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_trie_matches_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(2)
    said = [("user", "Hi"), ("user", "né"), ("assistant", "Hi"), ("", ""), ("user", "long " * 50)]
    conversations = {c: [rng.choice(said[:2 + d % 4]) for d in range(rng.choice([0, 1, 2, 3, 7]))] for c in range(-3, 60)}
    conversations |= {c: [said[0], said[2]] for c in range(100, 130)}          # a very common one
    conversations[500] = [said[i % 5] for i in range(300)]
    rows = [(c, None if not at else at, role or None, text or None)
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_no_conversations_and_no_turns(spark):
    assert found(spark, [], []) == {}
    assert found(spark, [(None, 1, "user", "lost")], [4]) == plain_trie({4: []})


def test_medians_come_first():
    assert list(turn_trie.medians_first(7))[0] == 3
    assert sorted(turn_trie.medians_first(1000)) == list(range(1000))
