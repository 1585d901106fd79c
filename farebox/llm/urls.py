"""URL allow and block lists, applied by a sort-merge range join.

A host written backwards (``net.example.www.``) begins with the backwards form of
every domain above it, so a rule for a host and its subdomains covers one interval
of the sorted hosts, and such intervals are nested or apart.  Pages are sorted by
that key within their partitions and swept along the sorted rules; a stack holds
the rules whose interval is open.  Of the open rules whose path starts the page's
path, the longest wins; of equal ones, that with the longer host, then a block.

Pages are not shuffled, so a popular host costs nothing extra.  Rules reach the
tasks in blocks of at most ``BLOCK_BYTES``; with several blocks the pages are
swept once for each and keep the best rule so far.

Defined results: a null url, or one without ``://``, has an empty host and path
and fits no rule.  A page that no rule fits gets ``DEFAULT``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import bounded_blocks, stored
from farebox.sources.tables import read_table

BLOCK_BYTES = 1 << 24
DEFAULT = "allow"

# Rules of the page report: host, path, verdict.
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class RuleSweep:
    """Finds the best rule of each page, for pages that come sorted by host key."""

    def __init__(self, rules: list[tuple[str, str, str, str]]):
        by_key: dict[str, dict[str, tuple]] = {}
        for key, host, path, verdict in rules:
            # Compared as a whole: length of the rule, of its host, then a block before an allow.
            rank = (len(host) + len(path), len(host), verdict == "block", host + path, verdict)
            paths = by_key.setdefault(key, {})
            paths[path] = max(rank, paths.get(path, rank))
        # Only the lengths that rules have are tried on a path, which may be very long.
        self.rules = [(key, paths, sorted({len(p) for p in paths})) for key, paths in sorted(by_key.items())]
        self.next, self.key, self.open = 0, "", []

    def move_to(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()
        while self.next < len(self.rules) and self.rules[self.next][0] <= key:
            if key.startswith(self.rules[self.next][0]):
                self.open.append(self.rules[self.next])
            self.next += 1
        self.key = key

    def best(self, key: str, path: str) -> tuple | None:
        if key != self.key:
            self.move_to(key)
        return max((paths[path[:end]] for _, paths, ends in self.open for end in ends if path[:end] in paths), default=None)


def sweeper(block: list[tuple[str, str, str, str]]):
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = RuleSweep(block)
        for pages in batches:
            found = []
            for key, path, *before in zip(pages["key"], pages["path"], pages["size"], pages["host_size"], pages["rule"],
                                          pages["verdict"]):
                best = rules.best(key, path)
                size, host_size, rule, verdict = before
                if best and (rule is None or best[:3] > (size, host_size, verdict == "block")):
                    size, host_size, _, rule, verdict = best
                found.append((size, host_size, rule, verdict))
            pages[["size", "host_size", "rule", "verdict"]] = pd.DataFrame(
                found, columns=["size", "host_size", "rule", "verdict"], index=pages.index, dtype=object)
            yield pages

    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, winning rule and verdict of each page; ``rules`` has host, path and verdict."""
    host, address = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.col(url)
    listed = rules.where("host != '' AND path IS NOT NULL").select(host_key(host), host, "path", "verdict")
    out = pages.select(F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"))
    out = out.select("*", host_key(F.col("host")).alias("key"), F.lit(0).alias("size"), F.lit(0).alias("host_size"),
                     F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT).alias("verdict"))
    for i, block in enumerate(bounded_blocks(listed, BLOCK_BYTES)):
        if i:
            out = stored(out, "urls")   # one block of rules in memory at a time
        out = out.sortWithinPartitions("key").mapInPandas(sweeper(block), out.schema)
    return out.select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict under ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
