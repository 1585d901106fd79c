"""Shuffled shards of a corpus by a two-pass external shuffle.

First pass: each record goes to a shard, and within it to a bucket small enough
for one task's memory, both by seeded hashes.  Second pass: each bucket is put
into a fixed order, shuffled by Fisher-Yates with a seed of its own, and written.
A bucket that is made again after an executor is lost comes out the same.

The shard depends on the record's id and the number of shards only: the shard
whose hash with the id is highest wins, so with one more shard, records move to
the new one and nowhere else.

Equal rows have equal hashes.  Where a row occurs over ``MANY_COPIES`` times, its
copies are numbered and hashed with their numbers, so that they spread like others.

Defined results: a null text counts as the empty one.  Records that repeat, also
whole rows, are all kept.  Records without an id share one shard.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.scratch import free_name, stored
from farebox.session import scratch_path
from farebox.sources.tables import read_table

SHARDS = 16
BUCKET_BYTES = 32 << 20
MANY_COPIES = 1000
SEED = 20_240


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose hash with ``key`` is highest."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_bytes(text: Column) -> Column:
    """What a record takes in a shard: its UTF-8 bytes and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def bucket_shuffler(shard: str, bucket: str, mark: str, slot: str, seed: int):
    def shuffle(records: pa.Table) -> pa.Table:
        records = records.sort_by(mark)
        name = f"{seed}/{records[shard][0]}/{records[bucket][0]}".encode()
        order = np.arange(len(records))
        np.random.default_rng(zlib.crc32(name)).shuffle(order)   # numpy shuffles by Fisher-Yates
        return records.take(order).set_column(records.column_names.index(slot), slot, pa.array(np.arange(len(records))))

    return shuffle


def with_mark(records: DataFrame, mark: str, seed: int = SEED) -> DataFrame:
    """``records`` with a hash of each row; copies of very frequent rows get different ones."""
    columns = [F.col(f"`{c}`") for c in records.columns]
    marked = records.withColumn(mark, F.xxhash64(*columns, F.lit(seed)))
    frequent = stored(marked.groupBy(mark).count().where(F.col("count") > MANY_COPIES).select(mark), "frequent")
    if frequent.isEmpty():
        return marked
    count, copy = free_name(marked, "count"), free_name(marked, "copy")
    copies = (marked.join(frequent, mark, "left_semi").groupBy(*columns).agg(F.count("*").alias(count))
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(count)))))
    return marked.join(frequent, mark, "left_anti").select(*columns, mark).union(
        copies.select(*columns, F.xxhash64(*columns, F.lit(seed), F.col(copy)).alias(mark)))


def write_shards(records: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS,
                 bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Write ``records`` below ``path``, one folder a shard and one file a bucket, and read them back.

    Three columns are added (under longer names if taken): ``shard``, ``bucket``
    and ``slot``, the place within the bucket.
    """
    total = records.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    shard, bucket, slot, mark = (free_name(records, x) for x in ("shard", "bucket", "slot", "mark"))
    scattered = (with_mark(records, mark, seed)
                 .withColumn(shard, shard_of(F.col(key), shards, seed))
                 .withColumn(bucket, F.pmod(mark, F.lit(buckets)))
                 .withColumn(slot, F.lit(0).cast("long"))
                 .repartition(shards * buckets, shard, bucket))   # a task's share stays that of a few buckets
    shuffled = scattered.groupBy(shard, bucket).applyInArrow(
        bucket_shuffler(shard, bucket, mark, slot, seed), scattered.schema)
    shuffled.drop(mark).write.partitionBy(shard).parquet(path)
    return records.sparkSession.read.schema(shuffled.drop(mark).schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there, with the shard it would have if there were one more."""
    written = write_shards(read_table(spark, tables_dir, "documents"), scratch_path(spark, "shards")).select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "bucket", "slot")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    return written.join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
        (F.col("start") + F.col("slot")).alias("slot"), shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
