"""Helpers the text operators share: intermediate tables and column names."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from farebox.session import scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand Python about ``size`` of rows at a time from now on, unless the session has its own bound.

    Batches are otherwise counted in rows, and thousands of long texts fill the
    executor's memory several times over: in the JVM, in transit and in Python.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and keeps results that several later steps use from being computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names match in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_blocks(df: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """The rows of a reference table, streamed to the driver in blocks of at most about ``max_bytes``.

    A block is what tasks may hold in memory; a table of several blocks is worked
    through block by block.  There is always at least one block.
    """
    block, size = [], 0
    for row in df.toLocalIterator():
        block.append(tuple(bytes(x) if isinstance(x, bytearray) else x for x in row))
        size += sum(len(x) for x in block[-1] if isinstance(x, (str, bytes)))
        if size >= max_bytes:
            yield block
            block, size = [], 0
    yield block
