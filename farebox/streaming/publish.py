"""Idempotent publishing of micro-batch outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def write_batch_partition(df: DataFrame, batch_id: int, path: str,
                          partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``; a replay overwrites the same folder."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   values: Sequence[str], schema_of: DataFrame | None = None) -> DataFrame:
    """The newest published version of every key (nulls in keys compare equal)."""
    changes = spark.read.parquet(path)
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v"))
    out = newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
    if schema_of is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema_of.schema.fields])
    return out


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
