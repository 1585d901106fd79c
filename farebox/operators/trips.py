"""Trip-level fact: one row per raw trip with a deterministic hashed id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.functions.numbers import count_rows
from farebox.operators.staging import stage_trips


def trip_fact_from_staged(stg: DataFrame, *extra: str) -> DataFrame:
    """Project staged trips to the trip fact; a narrow map, no shuffle.  ``extra`` names columns to carry along."""
    return stg.select(
        trip_id().alias("trip_id"),
        "vendor_id", "pickup_location_id", "dropoff_location_id",
        "pickup_datetime", "dropoff_datetime", "fare_amount", "total_amount", *extra,
    )


def trip_fact(raw: DataFrame) -> DataFrame:
    """Raw trips -> trip fact, repeats and reversals included."""
    return trip_fact_from_staged(stage_trips(raw))


def settled_trip_fact(raw: DataFrame) -> DataFrame:
    """One row a trip id: re-sent copies count once, and what reversals took back is taken off.

    Rows meet by trip id once; both folds, of equal rows and of a trip's rows, use that order.
    """
    keyed = raw.withColumn("trip_id", trip_id("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                              "pulocationid", "dolocationid"))
    different = keyed.repartition("trip_id").groupBy(*keyed.columns).agg(count_rows().alias("copies"))
    trip = {"vendor_id": "vendorid", "pickup_location_id": "pulocationid", "dropoff_location_id": "dolocationid",
            "pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"}
    return different.groupBy("trip_id").agg(
        *[F.max(source).alias(name) for name, source in trip.items()],
        *[F.round(F.sum(c), 2).alias(c) for c in ("fare_amount", "total_amount")],
        F.sum("copies").alias("raw_rows"))
