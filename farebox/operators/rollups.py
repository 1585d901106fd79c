"""Daily and monthly rollups of valid trips.

All rollups are hash aggregations: Spark combines partial sums on the map
side, so only one row per group and partition crosses the shuffle, however
hot a pickup zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import month_label
from farebox.functions.numbers import count_rows, sum_or_zero
from farebox.schema import MEASURES, ROUTE_KEY, TRIP_ROLLUP_KEY


def trip_measures() -> list[Column]:
    """trip_count plus the five null-ignoring sums of the daily fact."""
    return [count_rows().alias("trip_count")] + [
        sum_or_zero(src).alias(name) for name, src in MEASURES
    ]


def group_count(df: DataFrame, keys: list[str] | tuple[str, ...], name: str = "count") -> DataFrame:
    """Rows per group; null keys form groups of their own."""
    return df.groupBy(*keys).agg(count_rows().alias(name))


def daily_trip_rollup(valid: DataFrame) -> DataFrame:
    """Trips and sums per day, vendor, route and payment type."""
    return valid.groupBy(*TRIP_ROLLUP_KEY).agg(*trip_measures())


def daily_route_rollup(valid: DataFrame) -> DataFrame:
    """Trips and sums per day and route (the daily fact's grain)."""
    return valid.groupBy(*ROUTE_KEY).agg(*trip_measures())


def monthly_route_rollup(valid: DataFrame) -> DataFrame:
    """Trips and sums per pickup month and route."""
    return (valid.withColumn("trip_month", month_label("trip_date"))
            .groupBy("trip_month", "pickup_location_id", "dropoff_location_id")
            .agg(*trip_measures()))


def daily_revenue_totals(valid: DataFrame) -> DataFrame:
    """Valid trips, fares, tips and revenue per pickup date."""
    return valid.groupBy("trip_date").agg(
        count_rows().alias("trips"),
        sum_or_zero("fare_amount").alias("total_fare"),
        sum_or_zero("tip_amount").alias("total_tips"),
        sum_or_zero("total_amount").alias("total_revenue"),
    )


def route_fact_rows(route_rollup: DataFrame) -> DataFrame:
    """A route-grain rollup in the fact table's column order, vendor and payment null."""
    return route_rollup.select(
        "trip_date",
        F.lit(None).cast("int").alias("vendor_id"),
        "pickup_location_id", "dropoff_location_id",
        F.lit(None).cast("int").alias("payment_type"),
        "trip_count", "total_passengers", "total_distance", "total_fare",
        "total_tips", "total_revenue",
    )
