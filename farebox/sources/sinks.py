"""Writers: plain appends, views and typed tables.

Path-based Parquet tables keep the jobs independent of any metastore; the
catalog forms (``*_table``) are thin statements over ``saveAsTable`` and SQL
DDL for sessions that have a shared catalog.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.warehouse import Change, Table

log = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """A batch carries a column its target table lacks."""


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Order ``df``'s columns as ``target``; a missing column is null, an extra one fails."""
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if extra:
        raise SchemaMismatchError(f"columns not in the target table: {extra}")
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])


def append_table(df: DataFrame, change: Change, table: Table) -> int:
    """Append by column name, keeping duplicates; returns the number of rows, counted during the write."""
    obs = Observation("appended")
    rows = align_to_schema(df, table.schema).observe(obs, F.count(F.lit(1)).alias("rows"))
    change.append(table, change.write(rows, table.part, table.name).get(table.name, {}))
    log.info("appended %d rows to %s", obs.get["rows"], table.name)
    return obs.get["rows"]


def materialize_view(spark: SparkSession, query: DataFrame | str, name: str) -> DataFrame:
    """Create or replace a session view named ``name``.

    Given SQL text, the view is re-resolved on every use, so rows later
    appended to the Parquet folders it reads (``parquet.`path` ``) show
    through.  Given a DataFrame, the view keeps the file listing the
    DataFrame was created with.
    """
    if isinstance(query, str):
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
    else:
        query.createOrReplaceTempView(name)
    return spark.table(name)


def materialize_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table with a query's full result."""
    df.write.mode("overwrite").parquet(path)


def declared_columns(schema: T.StructType, not_null: Sequence[str], measures: Sequence[str]) -> str:
    """DDL of a table's columns: ``not_null`` ones may hold no null, and ``measures`` are 0 by default."""
    return ", ".join(f.name + " " + f.dataType.simpleString() + (" NOT NULL" if f.name in not_null else "")
                     + (f" DEFAULT CAST(0 AS {f.dataType.simpleString()})" if f.name in measures else "")
                     for f in schema.fields)


def create_typed_table(spark: SparkSession, name: str, ddl_columns: str, replace: bool = True,
                       schema: str | None = None, location: str | None = None) -> None:
    """``DROP``/``CREATE TABLE ... USING parquet`` with declared types and defaults in a catalog.

    Parquet tables accept ``NOT NULL`` but do not enforce it; validate
    batches before inserting (see ``quality.enforce_constraints``).
    """
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        name = f"{schema}.{name}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet{where}")


def insert_select(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Insert a query result into a catalog table by column name, casting to its types.

    Columns the result lacks take the table's declared defaults.
    """
    cols = ", ".join(f"`{c}`" for c in df.columns)
    view = f"__insert_{abs(hash(name))}"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def post_load_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run user SQL over freshly loaded data; ``{name}`` placeholders bind ``tables``."""
    return spark.sql(sql, **tables)
