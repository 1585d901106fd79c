"""Relational database sink and source over JDBC.

Appends go through Spark's JDBC writer: every partition is one writer with
its own connection, sending multi-row batches of ``batch_size`` rows; the
number of concurrent writers is capped with ``numPartitions`` (Spark
coalesces, it does not shuffle).

Some databases cannot hold every double: Derby's DOUBLE rejects NaN.  With
``exact_doubles`` the double columns are stored as their shortest exact
decimal text (``NaN``, ``Infinity`` and ``-0.0`` included) and decoded on
read, so no value is changed to fit the database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
DEFAULT_BATCH_SIZE = 100_000


def private_database_url(name: str | None = None) -> str:
    """An in-memory embedded database only this JVM can reach (no server, no port).

    Executors of a local session share the driver's JVM; on a cluster each
    executor JVM would get its own copy, so use a real database URL there.
    """
    return f"jdbc:derby:memory:{name or 'farebox_' + uuid.uuid4().hex[:12]};create=true"


def _double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE,
                writers: int = 8, driver: str | None = None, exact_doubles: bool = False,
                text_type: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append ``df`` by column name into ``table``, creating it if absent.

    ``text_type`` overrides the database type of string columns when the
    table is created.
    """
    doubles = _double_columns(df.schema) if exact_doubles else []
    out = df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in doubles else F.col(f"`{c}`")
                      for c in df.columns])
    writer = (out.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size))
              .option("numPartitions", str(writers)))
    if text_type:
        column_types = [f"{f.name} {text_type}" for f in out.schema.fields
                        if isinstance(f.dataType, T.StringType)]
        writer = writer.option("createTableColumnTypes", ", ".join(column_types))
    if driver:
        writer = writer.option("driver", driver)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_read(spark: SparkSession, url: str, table: str, schema: T.StructType,
              driver: str | None = None, exact_doubles: bool = False,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table`` back with the declared ``schema`` (names and types).

    With ``partition_column`` and its bounds, reads in parallel ranges.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    by_upper = {c.upper(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = F.col(f"`{by_upper.get(f.name.upper(), f.name)}`")
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)
