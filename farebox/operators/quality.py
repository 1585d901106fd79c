"""Data-quality checks.

Every check returns the same report shape,
``(relation, check_name, column_name, failures, passed)``, as a DataFrame
computed on the cluster.  Checks on one relation are fused: all null counts
come from a single aggregation, and the fact table's three checks share one
shuffle.  Only the final one-row results ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.numbers import count_rows
from farebox.schema import REPORT_COLUMNS


class QualityCheckError(RuntimeError):
    """Raised when a check or a declared constraint fails."""

    def __init__(self, message: str, failures: list | None = None):
        super().__init__(message)
        self.failures = failures or []


def _report_row(relation: str, check_name: str, column_name: str, failures: Column) -> list[Column]:
    failures = F.coalesce(failures.cast("long"), F.lit(0).cast("long"))
    return [F.lit(relation).alias("relation"), F.lit(check_name).alias("check_name"),
            F.lit(column_name).alias("column_name"), failures.alias("failures"),
            (failures == 0).alias("passed")]


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``count_if(c IS NULL)`` for every column, in one pass.

    NaN and the empty string are values, not nulls.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def unpivot_counts(one_row: DataFrame, relation: str, check_name: str,
                   cols: Sequence[str]) -> DataFrame:
    """Turn a one-row count table into one report row per column."""
    renamed = one_row.select(*[F.col(f"`{c}`").alias(f"n{i}") for i, c in enumerate(cols)])
    entries = ", ".join(f"{_sql_text(c)}, n{i}" for i, c in enumerate(cols))
    return (renamed.selectExpr(f"stack({len(cols)}, {entries}) as (column_name, failures)")
            .select(F.lit(relation).alias("relation"), F.lit(check_name).alias("check_name"),
                    "column_name", F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long"))
                    .alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_not_null_columns(df: DataFrame, relation: str, cols: Sequence[str]) -> DataFrame:
    """dbt ``not_null`` for several columns, from one aggregation."""
    return unpivot_counts(null_counts(df, cols), relation, "not_null", cols)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count",
                   also: Column | None = None) -> DataFrame:
    """Key combinations held by more than one row; nulls compare equal.  Those that meet ``also`` are always kept."""
    repeated = F.col(count_name) > 1
    return df.groupBy(*keys).agg(count_rows().alias(count_name)).where(repeated if also is None else repeated | also)


def check_no_duplicates(df: DataFrame, relation: str, keys: Sequence[str],
                        check_name: str = "no_duplicates") -> DataFrame:
    """Number of key combinations (nulls equal) held by more than one row."""
    dups = duplicate_keys(df, keys).agg(count_rows().alias("n"))
    return dups.select(*_report_row(relation, check_name, ",".join(keys), F.col("n")))


def check_unique(df: DataFrame, relation: str, col: str) -> DataFrame:
    """dbt ``unique``: distinct non-null values held by more than one row."""
    return check_no_duplicates(df.where(F.col(col).isNotNull()), relation, [col], "unique")


def check_not_empty(df: DataFrame, relation: str) -> DataFrame:
    """Failures 1 when the relation has no row, else 0."""
    n = df.agg(count_rows().alias("n"))
    return n.select(*_report_row(relation, "not_empty", "", F.when(F.col("n") == 0, 1).otherwise(0)))


def check_no_nulls(df: DataFrame, relation: str, col: str,
                   check_name: str = "no_null") -> DataFrame:
    """Rows where ``col`` is null; an empty relation passes."""
    n = df.agg(F.count_if(F.col(col).isNull()).alias("n"))
    return n.select(*_report_row(relation, check_name, col, F.col("n")))


FACT_DUPLICATE_KEY = ("trip_date", "pickup_location_id", "dropoff_location_id", "payment_type")


def fact_checks(fact: DataFrame, relation: str = "fact_daily_routes",
                duplicate_key: Sequence[str] = FACT_DUPLICATE_KEY) -> DataFrame:
    """The daily fact's three checks in order: not_empty, no_null_trip_date, no_duplicates.

    One shuffle serves all three: grouping on a key that contains
    ``trip_date`` yields the row count, the null-date count and the number
    of repeated keys together.
    """
    per_key = fact.groupBy(*duplicate_key).agg(
        count_rows().alias("n"),
        F.count_if(F.col("trip_date").isNull()).alias("null_dates"))
    totals = per_key.agg(
        F.when(F.coalesce(F.sum("n"), F.lit(0)) == 0, 1).otherwise(0).cast("long").alias("f0"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).cast("long").alias("f1"),
        F.count_if(F.col("n") > 1).cast("long").alias("f2"))
    key = ",".join(duplicate_key)
    return totals.selectExpr(
        f"stack(3, 'not_empty', '', f0, 'no_null_trip_date', 'trip_date', f1, "
        f"'no_duplicates', '{key}', f2) as (check_name, column_name, failures)"
    ).select(F.lit(relation).alias("relation"), "check_name", "column_name", "failures",
             (F.col("failures") == 0).alias("passed"))


def raise_on_failure(report: DataFrame, what: str = "quality checks") -> list:
    """Collect a (small) report and raise if any row did not pass."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check_name']}({r['column_name']})={r['failures']}" for r in failed)
        raise QualityCheckError(f"{what} failed: {names}", failed)
    return rows


def enforce_constraints(batch: DataFrame, not_null: Sequence[str],
                        key: Sequence[str]) -> DataFrame:
    """Constraint report of a batch before it is written.

    ``not_null`` rows count nulls per declared column (one pass); the
    ``primary_key`` row counts key combinations held by more than one row.
    Columns: check_name, column_name, failures, passed.
    """
    # One grouping on the key yields the null counts and the repeated keys.
    per_key = batch.groupBy(*key).agg(
        count_rows().alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null{i}") for i, c in enumerate(not_null)])
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"__null{i}"), F.lit(0)).cast("long").alias(f"n{i}")
          for i in range(len(not_null))],
        F.count_if(F.col("__n") > 1).cast("long").alias("dup"))
    entries = [f"'not_null', {_sql_text(c)}, n{i}" for i, c in enumerate(not_null)]
    entries.append(f"'primary_key', {_sql_text(','.join(key))}, dup")
    return (totals.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) "
                              "as (check_name, column_name, failures)")
            .withColumn("passed", F.col("failures") == 0))


def check_sql(spark: SparkSession, name: str, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a check query; it passes when every value of its first row is truthy.

    No row, or a false, zero, empty or null value in it, fails.  ``tables``
    are bound to ``{name}`` placeholders in the SQL text.  The query's first
    row is the only data brought to the driver.
    """
    result = spark.sql(sql, **tables) if tables else spark.sql(sql)
    first = result.first()
    passed = first is not None and all(first)
    return spark.createDataFrame(
        [("sql", name, "", 0 if passed else 1, passed)],
        "relation string, check_name string, column_name string, failures bigint, passed boolean")


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(*REPORT_COLUMNS)
