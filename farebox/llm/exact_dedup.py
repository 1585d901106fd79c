"""Exact duplicates: texts that are equal once white space is gone, found in three merges.

Every merge groups by the whole normalised text, next to its digest, so texts are
equal only if each character is:

1. Each task merges the equal texts among its own rows, before anything is shuffled.
2. The rest meets by digest, salt and text.  Only a hot digest has salts: one for
   every ``hot`` rows, so that no task gathers all copies of a common text.
3. The winners of a hot digest's salts meet once more.  All other groups are complete
   by then and send no text along.

Hot digests number at most ``HOT_SHARE`` whatever the size of the input, as each holds
more than that part of all rows.  So their list can go to every task.

Everything is built from DataFrame functions.

Defined results: a null text is the empty one, and all blank texts are equal.  The row
with the longest original text stays, then the one with the smallest id; a missing id
comes last.  Rows repeated with one id all carry the same answer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.scratch import stored
from farebox.sources.tables import read_table

HOT_ROWS = 1000              # a digest with fewer rows is never hot
HOT_SHARE = 100_000          # nor is one with less than this part of all rows


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def with_digest(docs: DataFrame, key: str, text: str, digest=text_digest) -> DataFrame:
    """Each document's key, text length, normalised text and its digest."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key).cast("long").alias("key"), F.char_length(body).alias("length"),
                        F.regexp_replace(body, r"[\x20\x09-\x0D]+", "").alias("content"))
            .withColumn("digest", digest(F.col("content"))))


def preference(length: Column, key: Column) -> Column:
    """A number that is greatest for the longest text and, of those, for the smallest key."""
    last = F.lit(Decimal(2**63 - 1))
    return length.cast("decimal(10,0)") * F.lit(Decimal(10**20)) + last - F.coalesce(key.cast("decimal(20,0)"), last)


def merged(rows: DataFrame, by: list[str]) -> DataFrame:
    """Groups of equal ``by``: their members, and the row that stays."""
    return rows.groupBy(*by).agg(F.sum("members").alias("members"), F.max_by("keep", "rank").alias("keep"),
                                 F.max("rank").alias("rank"))


def hot_digests(prints: DataFrame, hot_rows: int) -> DataFrame:
    """Digests with more than ``hot_rows`` rows, and the number of salts to split them into."""
    counted = prints.groupBy("digest").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > hot_rows)
    return stored(counted.select("digest", F.ceil(F.col("rows") / hot_rows).cast("int").alias("salts")), "hot_digests")


def with_salt(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` with their digest's ``salts``, if it is hot, and their own ``salt``, else 0."""
    return rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "salt", F.pmod(F.xxhash64("key"), F.coalesce("salts", F.lit(1))).cast("int"))


def text_groups(content: DataFrame, hot: DataFrame) -> DataFrame:
    """One row for each different text: its digest, its salts, the key that stays and the number of members."""
    rows = with_salt(content, hot).withColumns({
        "members": F.lit(1).cast("long"), "keep": F.col("key"), "rank": preference(F.col("length"), F.col("key"))})
    winners = merged(rows, ["digest", "salts", "salt", "content"])
    hot_text = F.when(F.col("salts").isNotNull(), F.col("content"))
    winners = stored(winners.withColumn("content", hot_text), "salt_winners")
    whole = merged(winners.where("salts IS NOT NULL"), ["digest", "salts", "content"])
    columns = ["digest", "salts", "members", "keep"]
    return winners.where("salts IS NULL").select(*columns).unionByName(whole.select(*columns))


def one_text_a_digest(groups: DataFrame) -> DataFrame:
    """``groups``, which fail if two different texts have one digest: nobody knows such a pair for SHA-256."""
    counted = groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), *[F.first(c).alias(c) for c in ("salts", "members", "keep")])
    return counted.where(F.assert_true(F.col("texts") == 1, "different texts have the same digest").isNull()).drop("texts")


def find_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", hot_rows: int | None = None,
                          digest=text_digest) -> DataFrame:
    """For each document the group's ``keep_id`` and ``group_size``, whether it is ``kept``, and ``text_sha256``.

    ``hot_rows`` may set how many rows make a digest hot.
    """
    content = with_digest(docs, key, text, digest)
    prints = stored(content.select("key", "digest"), "digests")
    hot = hot_digests(prints, hot_rows or max(HOT_ROWS, prints.count() // HOT_SHARE))
    groups = one_text_a_digest(text_groups(content, hot))
    # Every salt of a hot digest finds its own copy of the group's row.
    answers = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))).drop("salts")
    return with_salt(prints, hot).drop("salts").join(answers, ["digest", "salt"]).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("members").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))
