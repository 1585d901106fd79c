"""A trie of conversation prefixes: what conversations share from their start, and what sharing it saves.

A node stands for a sequence of turns with which at least one conversation starts.

1. A turn becomes a fixed-width id made of a digest of its role and text and of the
   text's size.  A conversation becomes its ids in a row, which sort like the trie.
2. Conversations are sorted and cut into shards of about ``SHARD_TURNS`` turns.
   Equal ones may part too, so a common conversation fills many shards.
3. Each shard numbers its ids and inserts its distinct sequences into a ternary search
   tree, always the median of a stretch first, which keeps the tree balanced.  A pass
   over the nodes from the last to the first then adds up each subtree.
4. A shard can't complete the nodes on its first and last sequence, as its neighbours may
   hold the rest.  Only those nodes meet in one task, in order, which merges equal ones
   and completes each when no later shard can add to it.  They grow with the number of
   shards and not of conversations.

A conversation is one record, so its ids (24 bytes a turn) must fit into one row.

Defined results: turns without a number come first, and turns of equal number go by
their ids.  A missing role or text is the empty one.  Turns without a conversation
are left out.  Repeated turns count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import stored
from farebox.operators.joins import broadcast_if_small

ID = 24                      # bytes of a turn's id: 16 of the digest, 8 of the text's size
SHARD_TURNS = 200_000
BATCH = 10_000               # nodes handed on at once

# ``prefix`` names nodes where conversations end, and those that several shards may share;
# ``parent_prefix`` names a parent of that kind.  ``place`` orders shared nodes and is null for complete ones.
NODES = ("conv_id long, depth int, parent_conv_id long, parent_prefix string, prefix string, place long, size long, "
         "n_convs long, n_children long, n_leaves long, saved_bytes long")
COLUMNS = [field.split()[0] for field in NODES.split(", ")]


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    size = F.octet_length(text).cast("long")
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256)
    return F.concat(F.left(digest, F.lit(32)), F.lpad(F.hex(size), 16, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None,
                       conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Each conversation's ``path``, its turns' ids in order, and the ``prefix`` that names its last node."""
    rows = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("at"), turn_id(F.col("role"), F.col("text")).alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["id"])
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))
            .withColumn("prefix", F.sha2("path", 256)))


# Inside a shard ----------------------------------------------------------------------

def distinct_paths(batches: Iterator[pd.DataFrame]) -> tuple[list[bytes], list[int], list[int]]:
    """The different paths of a shard, sorted as they come, with their members and smallest conversation."""
    paths, members, smallest = [], [], []
    for batch in batches:
        for conv_id, path in zip(batch["conv_id"].tolist(), batch["path"]):
            if paths and paths[-1] == path:
                members[-1] += 1
                smallest[-1] = min(smallest[-1], conv_id)
            else:
                paths.append(bytes(path))
                members.append(1)
                smallest.append(conv_id)
    return paths, members, smallest


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


class SearchTree:
    """A ternary search tree over sequences of numbers.  Node 0 is the empty sequence; parents come before their children."""

    def __init__(self) -> None:
        self.symbol, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.below = [0], [0], [0]      # 0: no such node

    def _add(self, symbol: int, parent: int) -> int:
        for values, value in ((self.symbol, symbol), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.lower, 0), (self.higher, 0), (self.below, 0)):
            values.append(value)
        return len(self.symbol) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Add a sequence; returns the nodes of all its prefixes."""
        node, passed = 0, [0]
        for symbol in sequence:
            links, at, child = self.below, node, self.below[node]
            while child and self.symbol[child] != symbol:
                links = self.lower if symbol < self.symbol[child] else self.higher
                at, child = child, links[child]
            if not child:
                child = links[at] = self._add(symbol, node)
            node = child
            passed.append(node)
        return passed


def shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one shard: complete ones, and the shares in those on its first and last path."""
    paths, members, smallest = distinct_paths(batches)
    if not paths:
        return
    records, symbols = np.unique(np.frombuffer(b"".join(paths), np.dtype(f"V{ID}")), return_inverse=True)
    sizes = [int.from_bytes(record.tobytes()[-8:], "big") for record in records] + [0]
    ends = np.cumsum([0] + [len(path) // ID for path in paths]).tolist()
    symbols = symbols.tolist()

    tree, last = SearchTree(), {}
    edges: dict[int, tuple[int, str]] = {}                       # shared nodes: place and name
    for i in medians_first(len(paths)):
        passed = tree.insert(symbols[ends[i]:ends[i + 1]])
        last[passed[-1]] = i
        if i in (0, len(paths) - 1):
            name = sha256()
            for depth, node in enumerate(passed):
                name.update(paths[i][(depth - 1) * ID:depth * ID] if depth else b"")
                if i == 0 or node not in edges:
                    edges[node] = (depth + (i and 1 << 31), name.copy().hexdigest())

    n = len(tree.symbol)
    convs, first, children, leaves, saved = [0] * n, [2**63 - 1] * n, [0] * n, [0] * n, [0] * n
    for node, i in last.items():
        convs[node], first[node] = members[i], smallest[i]
    for node in range(n - 1, 0, -1):
        parent = tree.parent[node]
        convs[parent] += convs[node]
        first[parent] = min(first[parent], first[node])
        if node not in edges:                                     # shared nodes are added to their parents later
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * sizes[tree.symbol[node]]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    shard = TaskContext.get().partitionId() << 32
    rows = []
    for node in range(n):
        place, prefix = edges.get(node, (None, sha256(paths[last[node]]).hexdigest() if node in last else None))
        parent = tree.parent[node]
        shared = parent in edges
        rows.append((first[node], tree.depth[node], None if shared or not node else first[parent],
                     edges[parent][1] if shared else None, prefix, None if place is None else shard + place,
                     sizes[tree.symbol[node]], convs[node], children[node], leaves[node], saved[node]))
        if len(rows) == BATCH:
            yield pd.DataFrame(rows, columns=COLUMNS)
            rows = []
    yield pd.DataFrame(rows, columns=COLUMNS)


# Between shards ------------------------------------------------------------------------

def merge_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shared nodes made whole from their shares, which come in order: a stack holds the sequence that is still open."""
    stack, done = [], []

    def close() -> None:
        node = stack.pop()
        node["n_leaves"] += not node["n_children"]
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        if stack:
            node["parent_prefix"] = stack[-1]["prefix"]
            stack[-1]["n_children"] += 1
            stack[-1]["n_leaves"] += node["n_leaves"]
            stack[-1]["saved_bytes"] += node["saved_bytes"]
        node["place"] = None
        done.append(node)

    for batch in batches:
        for share in batch.to_dict("records"):
            depth = share["depth"]
            if len(stack) > depth and stack[depth]["prefix"] == share["prefix"]:
                node = stack[depth]
                node["conv_id"] = min(node["conv_id"], share["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    node[c] += share[c]
            else:
                while len(stack) > depth:
                    close()
                stack.append({**share, "parent_conv_id": None, "parent_prefix": None})
        yield pd.DataFrame(done, columns=COLUMNS)
        done.clear()
    while stack:
        close()
    yield pd.DataFrame(done, columns=COLUMNS)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie over stored :func:`conversation_paths`, one row a node.

    Columns: ``conv_id``, the smallest conversation that starts with the node's turns, and
    ``depth``, their number (together they name the node); ``parent_conv_id``;
    ``n_convs`` that start so; ``n_children``; ``n_leaves`` and ``saved_bytes`` of the whole
    subtree, a node saving its last text once for each conversation but the first; and
    ``prefix``, which matches that of the conversations that end in the node.
    """
    turns = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = paths.repartitionByRange(1 + turns // (ID * SHARD_TURNS), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.select("conv_id", "path").mapInPandas(shard_nodes, NODES), "trie_nodes")
    shared = nodes.where("place IS NOT NULL").repartition(1).sortWithinPartitions("place")
    merged = stored(shared.mapInPandas(merge_shared, NODES), "shared_nodes")
    names = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("named"))
    return (nodes.where("place IS NULL").unionByName(merged).join(broadcast_if_small(names), "parent_prefix", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_bytes", "prefix"))


def end_digests(paths: DataFrame) -> DataFrame:
    """For each ``prefix`` the SHA-256 of the conversations that end there, ascending and joined by commas.

    Conversations pass by one at a time, so equal ones may be any number.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prefix, running = None, None
        for batch in batches:
            done = []
            for name, conv_id in zip(batch["prefix"], batch["conv_id"].tolist()):
                if name == prefix:
                    running.update(b",%d" % conv_id)
                    continue
                if prefix is not None:
                    done.append((prefix, running.hexdigest()))
                prefix, running = name, sha256(b"%d" % conv_id)
            yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
        if prefix is not None:
            yield pd.DataFrame([(prefix, running.hexdigest())], columns=["prefix", "ends_sha256"])

    rows = paths.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return rows.mapInPandas(digest, "prefix string, ends_sha256 string")
