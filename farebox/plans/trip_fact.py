"""The trip fact: full rebuilds, refreshes of replaced months, and the 18 declared tests.

The staging view and the fact are one projection over the raw table.  In a warehouse the
fact is stored by load month, and each month's record notes the raw files it was made
from: a refresh rewrites exactly the months whose raw files are others now.  A failed
test is reported, never raised, and the table stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.staging import stage_trips
from farebox.operators.suite import declared_null_tests_from_raw, declared_tests
from farebox.operators.trips import trip_fact_from_staged
from farebox.plans.ingest import RAW_TRIPS, ingest_months, seeded_warehouse
from farebox.schema import TRIP_FACT_SCHEMA
from farebox.session import scratch_path
from farebox.sources import sinks
from farebox.sources.tables import read_table, table_path
from farebox.sources.warehouse import Change, Table, run_change

STAGING_VIEW = "stg_trips"
TRIP_FACT = Table("fact_trips", TRIP_FACT_SCHEMA, "load_month")


def staging_view_sql(raw_path: str) -> str:
    """The staging view over a raw Parquet table: 11 columns, five renamed."""
    return f"""
        SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
               tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
               dolocationid AS dropoff_location_id, passenger_count, trip_distance, fare_amount,
               tip_amount, total_amount, payment_type
        FROM parquet.`{raw_path}`"""


def layer_tests(raw: DataFrame, stg: DataFrame, fact: DataFrame) -> DataFrame:
    """The 18 declared tests.  Raw and staging counts share one scan of the raw table."""
    layers = declared_null_tests_from_raw(raw, ("raw_trips", "stg_trips"))
    return layers.unionByName(declared_tests(raw, stg, fact, relations=("fact_trips",)))


def rebuild_trip_fact(spark: SparkSession, raw_path: str, fact_path: str,
                      view_name: str = STAGING_VIEW) -> DataFrame:
    """Replace the staging view and the trip fact table; return the 18-test report.

    The view is SQL over the raw table's folder, so rows appended to the raw
    table later show through it.  The fact is rewritten in full.
    """
    stg = sinks.materialize_view(spark, staging_view_sql(raw_path), view_name)
    sinks.materialize_table(trip_fact_from_staged(stg), fact_path)
    return layer_tests(spark.read.parquet(raw_path), stg, spark.read.parquet(fact_path))


def refresh_months(change: Change, raw: Table = RAW_TRIPS) -> list[str]:
    """Rebuild the fact for the load months whose raw files changed since; returns those months."""
    source, fact = change.parts(raw), change.parts(TRIP_FACT)
    changed = [m for m in source if m not in fact or fact[m].get("made_from") != source[m]["folders"]]
    if changed:
        staged = stage_trips(change.read(raw, changed), "load_month")
        folders = change.write(trip_fact_from_staged(staged, "load_month"), "load_month", TRIP_FACT.name)
        change.replace(TRIP_FACT, changed, folders.get(TRIP_FACT.name, {}))
        for month in changed:
            change.note(TRIP_FACT, month, made_from=source[month]["folders"])
    return changed


# Jobs -------------------------------------------------------------------------

def trip_fact_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging and the trip fact from the raw table, then test all three layers."""
    return rebuild_trip_fact(spark, table_path(tables_dir, "trip_records"),
                             scratch_path(spark, "fact_trips"))


def trip_fact_month_refresh(spark: SparkSession, tables_dir: str, months: tuple[str, ...] = ("2021-02",)) -> DataFrame:
    """Replace some months of the stored raw trips by their landed files, and refresh the fact for them alone."""
    warehouse = seeded_warehouse(spark, tables_dir)
    run_change(warehouse, refresh_months)
    ingest_months(read_table(spark, tables_dir, "landing_lines"), warehouse, months)
    run_change(warehouse, refresh_months)
    return warehouse.read(TRIP_FACT)
