"""Incremental loading of the daily route fact.

The stored fact is insert-only: a load reads valid trips dated on or after
the fact's latest date (the high-water mark), and adds only keys the fact
does not hold yet.  The mark is collected as a one-row scalar so it becomes
a literal filter that reaches the Parquet scan; the same bound is applied to
the stored side of the anti join, which keeps that side to the last loaded
day instead of the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.numbers import count_rows, sum_or_zero
from farebox.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small
from farebox.operators.rollups import daily_route_rollup, route_fact_rows
from farebox.schema import FACT_DAILY_ROUTES_COLUMNS, ROUTE_KEY

EMPTY_MARK = dt.date(1900, 1, 1)


def high_water_mark(fact: DataFrame, col: str = "trip_date") -> DataFrame:
    """One row: the fact's greatest ``col``, or 1900-01-01 when it has none."""
    return fact.agg(F.coalesce(F.max(col), F.lit(EMPTY_MARK)).alias("mark"))


def mark_value(fact: DataFrame, col: str = "trip_date") -> dt.date:
    """The high-water mark as a driver-side scalar (one aggregated row)."""
    return high_water_mark(fact, col).first()["mark"]


def mark_and_size(fact: DataFrame, col: str = "trip_date") -> tuple[dt.date, int]:
    """The high-water mark and the fact's row count, from one aggregation."""
    row = fact.agg(F.coalesce(F.max(col), F.lit(EMPTY_MARK)).alias("mark"),
                   count_rows().alias("rows")).first()
    return row["mark"], row["rows"]


def mark_column(fact: DataFrame, col: str = "trip_date"):
    """The high-water mark as an uncorrelated scalar subquery, for lazy plans and views.

    Prefer :func:`mark_value` in batch jobs: a collected literal reaches the
    Parquet scan as a pushed filter, a subquery does not.
    """
    return high_water_mark(fact, col).scalar()


def incremental_filter(df: DataFrame, mark, col: str = "trip_date") -> DataFrame:
    """Rows dated on or after the mark (a date, or a column such as :func:`mark_column`).

    Without a mark these are all rows: for callers that read only the days since the mark.
    """
    if mark is None:
        return df
    bound = mark if isinstance(mark, Column) else F.lit(mark)
    return df.where(F.col(col) >= bound)


def stored_keys_since(fact: DataFrame, mark: dt.date | None,
                      key: tuple[str, ...] = ROUTE_KEY,
                      fact_rows: int | None = None) -> DataFrame:
    """Stored keys a batch dated on or after ``mark`` can hit, for semi and anti joins.

    With the fact's own high-water mark these are the keys of its last day:
    at most one per route, however long the history.  They are broadcast
    once a count proves that, so the anti join filters trips before the
    rollup without shuffling them; a larger side is left to a shuffle join.
    A known row count of the whole fact within the bound is proof enough
    and saves the count, and the shuffle that would make the keys distinct.
    """
    stored = incremental_filter(fact, mark).select(*key)
    if fact_rows is not None and fact_rows <= DEFAULT_BROADCAST_MAX_ROWS:
        return F.broadcast(stored)
    return broadcast_if_small(stored.distinct())


def route_batch(valid: DataFrame, mark: dt.date | None) -> DataFrame:
    """The route-grain batch of an incremental load, in fact column order."""
    return route_fact_rows(daily_route_rollup(incremental_filter(valid, mark)))


def insert_if_absent(batch: DataFrame, fact: DataFrame, mark: dt.date | None,
                     key: tuple[str, ...] = ROUTE_KEY,
                     fact_rows: int | None = None) -> DataFrame:
    """Batch rows whose key the fact does not hold; stored rows always win.

    A null key part never equals a stored key, so such a row stays in the
    result (and is then rejected by the constraint check).  ``fact_rows``,
    the fact's row count when already known, can spare the broadcast check.
    """
    stored = stored_keys_since(fact, mark, key, fact_rows)
    return batch.join(stored, list(key), "left_anti").select(*FACT_DAILY_ROUTES_COLUMNS)


def first_per_key(df: DataFrame, key: tuple[str, ...] | list[str],
                  order: tuple[str, ...] | list[str]) -> DataFrame:
    """One whole row per key: the lowest ``order`` values, nulls after every value.

    Implemented as a ``min`` over a struct whose leading fields encode the
    order, so Spark can combine partial minima before the shuffle instead of
    sorting whole partitions as a window would.
    """
    others = [c for c in df.columns if c not in key]
    rank_fields = []
    for c in order:
        rank_fields += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(f"__ord_{c}")]
    packed = F.struct(*rank_fields, *[F.col(c) for c in others])
    best = df.groupBy(*key).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(c) for c in key], *[F.col(f"__best.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def first_group_per_route_day(trip_rollup: DataFrame) -> DataFrame:
    """The five-key rollup's row with the lowest vendor, then payment type, per route-day."""
    return first_per_key(trip_rollup, ROUTE_KEY, ("vendor_id", "payment_type"))


def first_group_revenue_loss(trip_rollup: DataFrame) -> DataFrame:
    """Trips and revenue that keeping only the first group per route-day discards.

    One aggregation over the five-key rollup yields the route-day totals, the
    group count and the winning group together.
    """
    winner = F.struct(
        F.col("vendor_id").isNull(), F.col("vendor_id"),
        F.col("payment_type").isNull(), F.col("payment_type"),
        F.col("trip_count").alias("trips"), F.col("total_revenue").alias("revenue"))
    per_day = trip_rollup.groupBy(*ROUTE_KEY).agg(
        count_rows().alias("group_count"),
        F.sum("trip_count").alias("all_trips"),
        F.sum("total_revenue").alias("all_revenue"),
        F.min(winner).alias("__kept"),
    ).where(F.col("group_count") > 1)
    return per_day.select(
        *ROUTE_KEY, "group_count", "all_trips",
        F.col("__kept.trips").alias("kept_trips"),
        (F.col("all_trips") - F.col("__kept.trips")).alias("lost_trips"),
        "all_revenue",
        F.col("__kept.revenue").alias("kept_revenue"),
        (F.col("all_revenue") - F.col("__kept.revenue")).alias("lost_revenue"),
    )


def skipped_existing_keys(batch: DataFrame, fact: DataFrame, mark: dt.date) -> DataFrame:
    """Batch route-days the load skips because the key is stored, with both versions' counts."""
    stored = (fact.where(F.col("trip_date") >= F.lit(mark))
              .select(*ROUTE_KEY, F.col("trip_count").alias("stored_trip_count"),
                      F.col("total_revenue").alias("stored_revenue")))
    return batch.join(stored, list(ROUTE_KEY), "inner").select(
        *ROUTE_KEY,
        F.col("trip_count").alias("batch_trip_count"),
        F.col("total_revenue").alias("batch_revenue"),
        "stored_trip_count", "stored_revenue",
    )


def late_rows_skipped(valid: DataFrame, fact: DataFrame, mark: dt.date) -> DataFrame:
    """Valid trips an incremental load will never load, per date and reason.

    ``before_mark``: dated before the mark.  ``existing_key``: dated on or
    after it, on a route-day key the fact already holds.
    """
    stored = stored_keys_since(fact, mark)
    before = valid.where(F.col("trip_date") < F.lit(mark)).withColumn("reason", F.lit("before_mark"))
    hits = (incremental_filter(valid, mark).join(stored, list(ROUTE_KEY), "left_semi")
            .withColumn("reason", F.lit("existing_key")))
    cols = ["trip_date", "reason", "total_amount"]
    return (before.select(*cols).unionByName(hits.select(*cols))
            .groupBy("trip_date", "reason")
            .agg(count_rows().alias("trips"), sum_or_zero("total_amount").alias("revenue")))
