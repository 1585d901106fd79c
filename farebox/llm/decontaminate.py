"""Benchmark decontamination with Wu-Manber multi-pattern search over words.

Words are runs of letters, digits and non-ASCII characters, lower-cased in
ASCII.  Every ``WINDOW`` consecutive words of a benchmark item form a pattern;
an item with fewer words is one shorter pattern.  A document word inside any
occurrence of a pattern is *hit*, and a document is contaminated when at least
one word in ``1 / MIN_SHARE`` is hit.

The search takes words, not bytes, as its symbols.  A shift table over blocks of
two words says how far the scan may jump without missing an occurrence (up to
``WINDOW - 1`` words where a block is in no pattern); where it says zero, the
patterns that end in that block are compared word by word.  Patterns of each
length have a table of their own, so one short item does not shorten the jumps.

The benchmark reaches the tasks in blocks of at most ``BLOCK_BYTES`` of text;
with more than one block the documents are searched once for each.

Defined results: a null or wordless text has no words and no hits; null or empty
items have no patterns; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import bounded_blocks, free_name, stored
from farebox.sources.tables import read_table

WINDOW = 13
MIN_SHARE = 20               # contaminated from one hit word in 20 on
BLOCK_BYTES = 1 << 20

_LETTERS = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
# Bytes of UTF-8 text: A-Z in lower case, and a space for all that separates words.
_WORD_BYTES = bytes(low if (low := b + 32 if 65 <= b <= 90 else b) in _LETTERS else 32 for b in range(256))

FOUND = "n_words bigint, n_hit bigint, spans array<int>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class ShiftTable:
    """Wu-Manber tables for patterns of ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.ending[pattern[-self.block:]][pattern].add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence, in order, with the items that hold the pattern."""
        length, block, jump, shift = self.length, self.block, self.length - self.block + 1, self.shift.get
        at = length
        while at <= len(words):
            tail = tuple(words[at - block:at])
            step = shift(tail, jump)
            if step == 0:
                items = self.ending[tail].get(tuple(words[at - length:at]))
                if items:
                    yield at - length, items
                step = 1
            at += step


def shift_tables(items: list[tuple[str | None, bytes | None]]) -> list[ShiftTable]:
    tables: dict[int, ShiftTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        if length:
            table = tables.setdefault(length, ShiftTable(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start:start + length]), item)
    return list(tables.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint ``start, end, start, end, ...`` that cover the same words."""
    merged: list[int] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += start, end
    return merged


def search(text: bytes | None, tables: list[ShiftTable], spans=(), items=()) -> tuple[int, int, list[int], list[str]]:
    """Words, hit words, their spans and the items found, added to what earlier blocks found."""
    words = words_of(text)
    found, names = [*zip(spans[::2], spans[1::2])], set(items)
    for table in tables:
        for start, holders in table.occurrences(words):
            found.append((start, start + table.length))
            names |= holders
    merged = merge_spans(found)
    return len(words), sum(merged[1::2]) - sum(merged[::2]), merged, sorted(names - {None})


def searcher(block: list[tuple[str | None, bytes]]):
    """A function of a text column that searches for the patterns of one block of items."""

    @F.pandas_udf(FOUND)
    def overlap(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        tables = shift_tables(block)
        for texts, spans, items in batches:
            yield pd.DataFrame([search(t, tables, () if s is None else [int(x) for x in s], () if i is None else i)
                                for t, s, i in zip(texts, spans, items)],
                               columns=["n_words", "n_hit", "spans", "items"])

    return overlap


def find_overlap(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with column ``into``: words, hit words, spans of hit words and the items they come from."""
    nothing = F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>")
    out, before = docs.withColumn(into, nothing), None
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
    for block in bounded_blocks(items, BLOCK_BYTES):
        if before is not None:
            out = stored(out, "overlap")  # one block's tables in memory at a time

        before = F.col(into)
        out = out.withColumn(into, searcher(block)(F.col(text).cast("binary"), before["spans"], before["items"]))
    return out


def is_contaminated(found: str):
    return (F.col(found)["n_hit"] > 0) & (MIN_SHARE * F.col(found)["n_hit"] >= F.col(found)["n_words"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, and whether it contaminates training data."""
    found = find_overlap(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                         read_table(spark, tables_dir, "benchmark"), "found")
    return found.select("doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated("found").alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that do not repeat benchmark items, as they are."""
    found = free_name(docs, "found")
    return (find_overlap(docs, benchmark, found).where(~is_contaminated(found))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
