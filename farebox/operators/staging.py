"""Staging layers over the raw trip table.

``stage_trips`` renames and keeps every row (the trip fact's input);
``stage_valid_trips`` keeps only trips the daily fact may count and dates them
by pickup day.  Both are pure projections and filters, so Catalyst pushes the
filters and the column list into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import cast_to_date

def stage_trips(raw: DataFrame, *extra: str) -> DataFrame:
    """Keep 11 raw columns and rename five; no cast, no filter.

    ``extra`` names further columns to carry after the staged ones.
    """
    return raw.select(
        F.col("vendorid").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount",
        "total_amount", "payment_type", *extra,
    )


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_non_negative(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every column is ``>= 0``: zero passes, null fails.

    NaN passes, because Spark orders NaN above every number.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def valid_trip_condition(pickup: str = "tpep_pickup_datetime",
                         distance: str = "trip_distance",
                         total: str = "total_amount") -> Column:
    """True exactly for the rows ``stage_valid_trips`` keeps (never null)."""
    return F.coalesce(F.col(pickup).isNotNull() & (F.col(distance) >= 0) & (F.col(total) >= 0),
                      F.lit(False))


# The raw columns ``stage_valid_trips`` reads; a copy of the raw rows made
# only to feed it needs no others.
VALID_TRIP_INPUT_COLUMNS = ("vendorid", "tpep_pickup_datetime", "pulocationid", "dolocationid",
                            "passenger_count", "trip_distance", "fare_amount", "tip_amount",
                            "total_amount", "payment_type")


def stage_valid_trips(raw: DataFrame, *extra: str) -> DataFrame:
    """Valid trips dated by pickup day: pickup present, distance and total not negative.

    ``extra`` names further raw columns to carry after the staged ones.
    """
    kept = filter_non_negative(filter_not_null(raw, "tpep_pickup_datetime"),
                               "trip_distance", "total_amount")
    return kept.select(
        F.col("vendorid").alias("vendor_id"),
        cast_to_date("tpep_pickup_datetime").alias("trip_date"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount",
        "total_amount", "payment_type", *extra,
    )


def picked_up_on(days: Iterable[dt.date], pickup: str = "tpep_pickup_datetime") -> Column:
    """True for pickups on any of ``days``; neighbouring days form one range, which the scan can filter by."""
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(1)
        else:
            ranges.append([day, day + dt.timedelta(1)])
    within = [(F.col(pickup) >= F.lit(first)) & (F.col(pickup) < F.lit(end)) for first, end in ranges]
    return reduce(Column.__or__, within, F.lit(False))


def invalid_reason(pickup: str = "tpep_pickup_datetime", distance: str = "trip_distance",
                   total: str = "total_amount") -> Column:
    """The first validity rule a raw row breaks, or null for a valid row."""
    return (F.when(F.col(pickup).isNull(), F.lit("no_pickup"))
            .when(F.col(distance).isNull() | (F.col(distance) < 0), F.lit("bad_distance"))
            .when(F.col(total).isNull() | (F.col(total) < 0), F.lit("bad_total")))


def invalid_trip_rows(raw: DataFrame) -> DataFrame:
    """Raw rows valid-trip staging drops, staged, with the first rule each breaks.

    Together with ``stage_valid_trips`` this covers every raw row exactly once.
    """
    flagged = raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return stage_trips(flagged, "reason")
