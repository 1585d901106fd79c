"""Whole runs over the warehouse: the monthly schedule, corrected deliveries, and overlapping backfills."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.staging import stage_trips
from farebox.plans.daily_fact import DAILY_ROUTES, load_daily_fact, recompute_days, valid_trip_days
from farebox.plans.ingest import (NOTED_TRIPS, RAW_TRIPS, ingest_landed_files, new_warehouse, parse_landed_files,
                                  replace_months)
from farebox.plans.trip_fact import STAGING_VIEW, TRIP_FACT, layer_tests, refresh_months
from farebox.sources import sinks
from farebox.sources.tables import read_table, stored
from farebox.sources.warehouse import Change, Table, Warehouse, run_change

log = logging.getLogger(__name__)


def tested_layers(warehouse: Warehouse, raw: Table) -> DataFrame:
    """The 18 declared tests over the warehouse's raw table, staging view and trip fact, stored as a report."""
    rows = warehouse.read(raw)
    stg = sinks.materialize_view(warehouse.spark, stage_trips(rows), STAGING_VIEW)
    report = stored(layer_tests(rows, stg, warehouse.read(TRIP_FACT)), "declared_tests")
    for r in report.where("NOT passed").collect():
        log.warning("%s %s(%s): %d failures", r["relation"], r["check_name"], r["column_name"], r["failures"])
    return report


def run_months(spark: SparkSession, landing_dir: str, warehouse: Warehouse, months: Sequence[str]) -> DataFrame:
    """The monthly schedule: each month's ingest and daily fact load in order, then the trip fact and its tests.

    A step that fails raises and so stops the run; what earlier steps published
    stays.  Running again is safe, as each step replaces or adds nothing new.
    Returns the report of the 18 declared tests.
    """
    for month in months:
        ingest_landed_files(spark, landing_dir, warehouse, [month])
        load_daily_fact(warehouse.read(NOTED_TRIPS), warehouse)
        log.info("loaded %s", month)
    run_change(warehouse, lambda change: refresh_months(change, NOTED_TRIPS))
    return tested_layers(warehouse, NOTED_TRIPS)


def correct_month(spark: SparkSession, landing_dir: str, warehouse: Warehouse, month: str) -> DataFrame:
    """Bring a month that was delivered again through all tables in one commit; returns the 18-test report.

    The new files replace the month in the raw table, the quarantine and the trip fact.
    The daily fact is recomputed on every date on which the old or the new rows hold
    a valid trip.  Other months and dates keep their files.
    """
    parsed = parse_landed_files(spark, landing_dir, [month], [c for c in RAW_TRIPS.schema.fieldNames() if c != "load_month"])

    def load(change: Change) -> None:
        removed = change.read(RAW_TRIPS, [month])
        replace_months(change, parsed, [month])
        days = valid_trip_days(removed.unionByName(change.read(RAW_TRIPS, [month])))
        refresh_months(change)
        recompute_days(change, change.read(RAW_TRIPS), days)

    run_change(warehouse, load)
    return tested_layers(warehouse, RAW_TRIPS)


def load_month(warehouse: Warehouse, rows: DataFrame, month: str, attempts: int = 1,
               turn: AbstractContextManager = nullcontext()) -> None:
    """Put one month's rows into the raw table and bring the daily fact up to date with them, in one commit.

    Loads of other months may run at the same time.  One that finds another commit
    in its way recomputes its dates from what is stored by then; its raw rows
    are written once.  Loads that share a lock as their ``turn`` write their raw rows
    side by side, but update the fact one after the other, so none makes another start over.
    """
    draft = warehouse.begin()
    folders = draft.write(rows, "load_month", RAW_TRIPS.name).get(RAW_TRIPS.name, {})
    draft.replace(RAW_TRIPS, [month], folders)
    new_days = set(valid_trip_days(draft.read(RAW_TRIPS, folders)))

    def load(change: Change) -> None:
        days = new_days | set(valid_trip_days(change.read(RAW_TRIPS, [month])))
        change.replace(RAW_TRIPS, [month], folders)
        recompute_days(change, change.read(RAW_TRIPS), days)

    with turn:
        run_change(warehouse, load, attempts)


def backfill_months(warehouse: Warehouse, raw: DataFrame, months: Sequence[str], at_once: int = 4) -> None:
    """Load several months by runs that overlap.  If some fail, the others still finish, and then this fails.

    The runs take turns at the fact.  Backfills elsewhere may still publish in between:
    a run tries again as often as there are months.
    """
    turn = Lock()
    with ThreadPoolExecutor(at_once) as pool:
        # As a constant, the month needs no sort before the write.
        runs = [pool.submit(load_month, warehouse, raw.where(F.col("load_month") == m).withColumn("load_month", F.lit(m)),
                            m, len(months), turn) for m in months]
    for run in runs:
        run.result()


# Jobs -------------------------------------------------------------------------

def concurrent_month_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all load months by overlapping runs that share one raw table and one daily fact; the fact afterwards."""
    raw = read_table(spark, tables_dir, "trip_records")
    months = [r["load_month"] for r in raw.select("load_month").distinct().collect()]
    warehouse = new_warehouse(spark)
    backfill_months(warehouse, raw, months)
    return warehouse.read(DAILY_ROUTES)
