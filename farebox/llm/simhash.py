"""Near-duplicates by SimHash fingerprints that differ in few bits.

A text's fingerprint has 64 bits; each is the majority vote of that bit over the
XXH64 hashes of the text's word shingles.  Texts link when their fingerprints
differ in at most ``MAX_BITS`` bits, and linked texts form components.

Links are found through an inverted index over the fingerprint's eight bytes by
position.  Three differing bits touch at most three bytes, so linked fingerprints
share at least ``MIN_SHARED`` positional bytes.  The index applies that count
filter in its keys: a fingerprint has one posting for each choice of
``MIN_SHARED`` positions, and two fingerprints meet in a list exactly when their
tally of shared positional bytes reaches the minimum.  Pairs that meet are
verified bit by bit.

Copies collapse before the index is built, because postings are made of distinct
fingerprints.  A list's members agree in five bytes, so it holds at most 2^24 of
them, and each list yields a spanning forest of its links, not all its pairs.
Forests are joined into components by rounds of star contraction.

Defined results: a text without words, or null, has fingerprint zero and links
like any other.  A document without an id takes part, but gives no component its
name; a component of such documents only is named null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from farebox.llm.scratch import free_name, stored
from farebox.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
MIN_SHARED = 8 - MAX_BITS
LONG_LIST = 2500             # members from which trying all bit flips is cheaper than all pairs

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK = 1 << 15


# Fingerprints --------------------------------------------------------------

def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
    else:
        words = [b" ".join(x) for x in zip(*[words[i:] for i in range(shingle_words)])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(words), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(w, SEED) for w in words[at:at + _CHUNK]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(words), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], "<u8").view("<i8"))


# Links ---------------------------------------------------------------------

def spanning_forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node it is linked to, over any number of links."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def long_list_links(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one posting list, found by flipping up to ``MAX_BITS`` of the bits that vary in it.

    Members come in any order.  Where many are close to each other, links found so
    far shrink to their spanning forest.
    """
    order = np.argsort(members)
    members = members[order]
    varying = int(np.bitwise_or.reduce(members ^ members[0]))
    bits = [np.uint64(1 << i) for i in range(64) if varying >> i & 1]
    left, right, held = [], [], 0
    for flips in range(1, MAX_BITS + 1):
        for chosen in combinations(bits, flips):
            wanted = members ^ np.bitwise_or.reduce(chosen)
            at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
            here = np.flatnonzero((members[at] == wanted) & (wanted > members))
            left.append(here)
            right.append(at[here])
            held += len(here)
            if held > 16 * len(members):
                root = spanning_forest(len(members), np.concatenate(left), np.concatenate(right))
                left, right, held = [np.arange(len(members))], [root], len(members)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def links_in_lists(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between members of the same posting list; rows are sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    for start, size in zip(starts[sizes > LONG_LIST], sizes[sizes > LONG_LIST]):
        a, b = long_list_links(members[start:start + size])
        left.append(a + start)
        right.append(b + start)
    after = np.repeat(starts + sizes, sizes)       # where each row's list ends
    rows = np.flatnonzero(np.repeat(sizes, sizes) <= LONG_LIST)
    for step in count(1):
        rows = rows[rows + step < after[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(members[rows] ^ members[rows + step]) <= MAX_BITS]
        left.append(near)
        right.append(near + step)
    return (np.concatenate(left), np.concatenate(right)) if left else (rows, rows)


def forest_of_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a partition's posting lists as (member, smallest member linked), one row a member at most."""
    keys, members = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is None:
            done = len(keys)
        else:
            keys = np.r_[keys, batch["key"].to_numpy()]
            members = np.r_[members, batch["member"].to_numpy().view(np.uint64)]
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0   # the last list may go on
        if not done:
            continue
        left, right = links_in_lists(keys[:done], members[:done])
        if len(left):
            nodes, at = np.unique(members[:done], return_inverse=True)
            root = spanning_forest(len(nodes), at[left], at[right])
            linked = np.flatnonzero(root != np.arange(len(nodes)))
            yield pd.DataFrame({"a": nodes[linked].view(np.int64), "b": nodes[root[linked]].view(np.int64)})
        keys, members = keys[done:], members[done:]


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``MAX_BITS`` of each other; ``distinct`` has column ``f``."""
    masks = [sum(255 << 8 * p for p in kept) for kept in combinations(range(8), MIN_SHARED)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("f").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    postings = distinct.select(F.explode(keys).alias("key"), F.col("f").alias("member"))
    return (postings.repartition("key").sortWithinPartitions("key")
            .mapInPandas(forest_of_lists, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """Each linked node with its component's root, by alternating large-star and small-star rounds."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        # Large star: neighbours above a node move to the smallest of its neighbourhood.
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .where("a != b").distinct())
        # Small star: a node and its neighbours below it move to the smallest of those.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("f"), F.col("b").alias("root"))
        state = now


def near_duplicate_groups(docs: DataFrame, columns: list[str], text: str = "text", name: str = "doc_id") -> DataFrame:
    """``columns`` of each document with its ``fingerprint`` (signed) and ``component_id``."""
    marked = stored(docs.select(*columns, fingerprints(F.col(text).cast("binary")).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min(name).alias("first")), "distinct")
    roots = components(fingerprint_links(distinct))
    of_root = (distinct.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f")))
    named = (of_root.join(of_root.groupBy("root").agg(F.min("first").alias("component_id")), "root")
             .select(F.col("f").alias("fingerprint"), "component_id", "root"))
    return marked.join(named, "fingerprint")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id its near-duplicates reach."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the smallest id, ties and missing ids by a hash of the row."""
    mark = free_name(docs, "mark")
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    marked = docs.select(F.col("doc_id"), F.col("text"), row.alias("mark"))
    groups = near_duplicate_groups(marked, ["doc_id", "mark"])
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    kept = (groups.groupBy("root", order.alias("o")).count().groupBy("root")
            .agg(F.min(F.struct("o", "count")).alias("m"))
            .select(F.col("m.o.mark").alias(mark), (F.col("m.count") > 1).alias("repeated")))
    found = docs.withColumn(mark, row).join(stored(kept, "kept").withColumnRenamed("repeated", f"{mark}_repeated"), mark)
    once, again = found.where(~F.col(f"{mark}_repeated")), found.where(F.col(f"{mark}_repeated"))
    return once.unionByName(again.dropDuplicates([mark])).select(*[F.col(f"`{c}`") for c in docs.columns])
