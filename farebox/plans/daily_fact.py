"""The daily route fact: incremental, insert-only loads, and recomputed dates, with checks.

The fact is stored by trip date, and each date's record in the warehouse's commit notes
its rows and repeated keys.  A load takes the high-water mark from those records, reads
valid trips dated on or after it, rolls them up, and keeps only keys that the fact does
not hold.  It writes the new rows once, and then counts nulls and keys on the dates that
it touches, stored rows included.  Only then does it publish them, so a failed check
leaves the fact as it was, and earlier dates are neither read nor checked again.

Two grains are offered.  ``route`` (the default) groups by date and route,
the fact's key, and keeps every trip.  ``first_group`` reproduces the
originally coded behaviour: five-key groups of which only the first (lowest
vendor, then payment type, nulls last) survives per route-day.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import incremental, quality, rollups
from farebox.operators.staging import (VALID_TRIP_INPUT_COLUMNS, picked_up_on, stage_valid_trips,
                                       valid_trip_condition)
from farebox.plans.ingest import new_warehouse
from farebox.schema import FACT_DAILY_ROUTES_SCHEMA, FACT_NOT_NULL_COLUMNS, ROUTE_KEY
from farebox.session import scratch_path
from farebox.sources.tables import read_table
from farebox.sources.warehouse import Change, Table, Warehouse, run_change

log = logging.getLogger(__name__)

DAILY_ROUTES = Table("fact_daily_routes", FACT_DAILY_ROUTES_SCHEMA, "trip_date")
GRAINS = ("route", "first_group")
NO_DATE = "__HIVE_DEFAULT_PARTITION__"      # Spark's name for the part of rows without a date
FILES_PER_DAY = 4                           # at most, where a load brings one day or two
FEW_DAYS, ONE_TASK_BYTES = 4, 8 << 20       # stored days that one task checks faster than several
ONE_TASK_TRIPS = 50_000                     # trips that one task rolls up faster than several

RawInput = DataFrame | Callable[[dt.date], DataFrame]


def fact_mark(change: Change) -> dt.date:
    """The latest stored trip date, or 1900-01-01; read from the commit, not from the rows."""
    return max([dt.date.fromisoformat(day) for day in change.parts(DAILY_ROUTES)] + [incremental.EMPTY_MARK])


def new_fact_rows(raw: RawInput, change: Change, grain: str = "route") -> DataFrame:
    """Rows an incremental load adds.

    ``raw`` is the raw trips, or a function that, given the fact's mark,
    returns the raw trips dated on or after it (so a caller can read only
    those days).  Such trips are not compared with the mark again: Spark
    compiles a date into the code of a query, so each of many loads would be
    compiled, and start slowly, anew.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    mark = fact_mark(change)
    recent = [day for day in change.parts(DAILY_ROUTES) if day >= mark.isoformat()]
    stored_rows = sum(change.parts(DAILY_ROUTES)[day]["rows"] for day in recent)
    since = None if callable(raw) else mark
    valid = incremental.incremental_filter(stage_valid_trips(raw(mark) if callable(raw) else raw), since)
    if grain == "route":
        batch = incremental.route_batch(valid, since)
    else:
        batch = incremental.first_group_per_route_day(rollups.daily_trip_rollup(valid))
    return incremental.insert_if_absent(batch, change.read(DAILY_ROUTES, recent), None, fact_rows=stored_rows)


def store_days(change: Change, rows: DataFrame, replaced: Iterable[str] | None = None,
               few_days: bool = False) -> list[str]:
    """Write fact rows by date; returns the dates written.

    The rows are added to their dates, or are all that the dates ``replaced`` hold from then on.
    Rows of a ``few_days`` are written by a few tasks as they are; those of many are first shuffled
    by date, or each task would write a file for each date.
    """
    dealt = rows.coalesce(FILES_PER_DAY) if few_days else rows.repartition("trip_date")
    written = change.write(dealt, "trip_date", DAILY_ROUTES.name).get(DAILY_ROUTES.name, {})
    if NO_DATE in written:
        raise quality.QualityCheckError("fact constraints failed: not_null:trip_date", ["not_null:trip_date"])
    if replaced is None:
        change.append(DAILY_ROUTES, written)
    else:
        change.drop_parts(DAILY_ROUTES, replaced)
        change.replace(DAILY_ROUTES, [], written)
    return list(written)


def count_days(change: Change, days: Iterable[str]) -> dict[str, int]:
    """Note the rows and repeated keys of some dates; returns the nulls in each declared column.

    One aggregation does it all, and one row a date reaches the driver.  A few small
    files are read by one task, which needs no shuffle to group their rows.
    """
    days = list(days)
    columns = [c for c in FACT_NOT_NULL_COLUMNS if c != "trip_date"]
    rows = change.read(DAILY_ROUTES, days)
    if len(days) <= FEW_DAYS and change.stored_bytes(DAILY_ROUTES, days) <= ONE_TASK_BYTES:
        rows = rows.coalesce(1)
    per_key = rows.groupBy(*ROUTE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in columns])
    per_day = per_key.groupBy("trip_date").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 1).alias("repeated"), *[F.sum(f"no_{c}").alias(c) for c in columns])
    nulls = dict.fromkeys(columns, 0)
    for r in per_day.collect():
        change.note(DAILY_ROUTES, r["trip_date"].isoformat(), rows=r["rows"], repeated=r["repeated"])
        for c in columns:
            nulls[c] += r[c]
    return nulls


def fact_report(change: Change) -> list[dict]:
    """The three checks of the whole fact, from what is noted about its dates.

    A null trip date never gets this far: it belongs to no date and fails the load.
    """
    days = change.parts(DAILY_ROUTES).values()
    failures = (("not_empty", "", int(not sum(d["rows"] for d in days))), ("no_null_trip_date", "trip_date", 0),
                ("no_duplicates", ",".join(ROUTE_KEY), sum(d["repeated"] for d in days)))
    return [{"relation": DAILY_ROUTES.name, "check_name": check, "column_name": column, "failures": n, "passed": not n}
            for check, column, n in failures]


def check_fact(change: Change, days: Iterable[str]) -> list[dict]:
    """Check the dates just written, then report on the whole fact.  A violated constraint or check stops the load."""
    nulls = [f"not_null:{c}={n}" for c, n in count_days(change, days).items() if n]
    if nulls:
        raise quality.QualityCheckError("fact constraints failed: " + ", ".join(nulls), nulls)
    report = fact_report(change)
    failed = [r for r in report if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check_name']}({r['column_name']})={r['failures']}" for r in failed)
        raise quality.QualityCheckError(f"daily fact checks failed: {names}", failed)
    return report


def add_new_keys(change: Change, raw: RawInput, grain: str = "route", full_refresh: bool = False) -> list[dict]:
    """Incremental load within a change: new keys only, stored rows never change."""
    if full_refresh:
        change.clear(DAILY_ROUTES)
    return check_fact(change, store_days(change, new_fact_rows(raw, change, grain), few_days=callable(raw)))


def recompute_days(change: Change, raw: DataFrame, days: Iterable[dt.date]) -> list[dict]:
    """Let some dates hold exactly the rollup of ``raw``'s valid trips; a date without any disappears."""
    days = sorted(days)
    trips = stage_valid_trips(raw.where(picked_up_on(days)))
    rows = rollups.route_fact_rows(rollups.daily_route_rollup(trips))
    return check_fact(change, store_days(change, rows, [day.isoformat() for day in days]))


def valid_trip_days(raw: DataFrame) -> list[dt.date]:
    """The dates on which ``raw`` holds a valid trip: a list bounded by the calendar."""
    return [r["trip_date"] for r in stage_valid_trips(raw).select("trip_date").distinct().collect()]


def load_daily_fact(raw: RawInput, warehouse: Warehouse, grain: str = "route", full_refresh: bool = False,
                    before_commit: Callable[[Change], None] | None = None) -> list[dict]:
    """Load the fact from raw trips; returns its three checks.

    A violated constraint or check publishes nothing and raises
    :class:`QualityCheckError`.  ``full_refresh`` replaces all rows; readers keep the old
    ones until the new are published.
    """
    def load(change: Change) -> list[dict]:
        report = add_new_keys(change, raw, grain, full_refresh)
        if before_commit is not None:
            before_commit(change)
        return report

    return run_change(warehouse, load)


def seeded_fact(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse whose daily fact holds the stored fact's rows; the input folder is read-only."""
    warehouse = new_warehouse(spark)
    run_change(warehouse, lambda change: count_days(change, store_days(change, read_table(spark, tables_dir, "route_day_facts"))))
    return warehouse


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


# Jobs -------------------------------------------------------------------------

def daily_route_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental route-grain load into the stored fact; the whole fact afterwards."""
    warehouse = seeded_fact(spark, tables_dir)
    load_daily_fact(_raw(spark, tables_dir), warehouse, "route")
    return warehouse.read(DAILY_ROUTES)


def daily_fact_first_group_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load as originally coded (first group per route-day); the fact afterwards."""
    warehouse = seeded_fact(spark, tables_dir)
    load_daily_fact(_raw(spark, tables_dir), warehouse, "first_group")
    return warehouse.read(DAILY_ROUTES)


def daily_route_fact_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the fact empty and load every valid trip, whatever its date."""
    warehouse = new_warehouse(spark)
    load_daily_fact(_raw(spark, tables_dir), warehouse, "route", full_refresh=True)
    return warehouse.read(DAILY_ROUTES)


def recompute_touched_days(spark: SparkSession, tables_dir: str, load_month: str = "2021-02") -> DataFrame:
    """Recompute every date on which one month's file holds a valid trip, from all months' trips."""
    warehouse, raw = seeded_fact(spark, tables_dir), _raw(spark, tables_dir)
    days = valid_trip_days(raw.where(F.col("load_month") == load_month))
    run_change(warehouse, lambda change: recompute_days(change, raw, days))
    return warehouse.read(DAILY_ROUTES)


def store_by_pickup_day(raw: DataFrame, path: str) -> DataFrame:
    """Write raw rows once to ``path``, partitioned by pickup day; read them back.

    Range partitioning on the day with a row hash as tie-breaker spreads a
    day holding a large share of the rows over many tasks, and keeps each
    task to a few adjacent days, so the write makes few files.  Rows with no
    pickup land in the null partition.  Readers that filter on
    ``pickup_day`` open only the days they ask for.
    """
    day = F.col("tpep_pickup_datetime").cast("date")
    (raw.withColumn("pickup_day", day)
        .repartitionByRange(F.col("pickup_day"), F.xxhash64(*raw.columns))
        .write.mode("errorifexists").partitionBy("pickup_day").parquet(path))
    schema = T.StructType([*raw.schema.fields, T.StructField("pickup_day", T.DateType())])
    return raw.sparkSession.read.schema(schema).parquet(path)


def replay_step_input(by_day: DataFrame, mark, day) -> DataFrame:
    """Raw rows a replay step loads: picked up from ``mark`` to ``day``, or with no pickup.

    Rows before the mark would be dropped by the load's own incremental
    filter, so leaving them out changes nothing; the bounds are on the
    partition column, so only those days' folders are opened.
    """
    d = F.col("pickup_day")
    return by_day.where(d.isNull() | d.between(F.lit(mark), F.lit(day))).drop("pickup_day")


def _remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created under a fresh unique name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replay_daily(raw: DataFrame, warehouse: Warehouse) -> int:
    """Load the fact once per pickup date in date order; returns the number of steps.

    Step ``d`` sees raw rows picked up on or before ``d`` (and rows with no
    pickup).  The dates are the distinct trip dates of the valid trips, a
    list bounded by the calendar, not by the data.

    The raw rows the load can count (valid trips, in the ten columns valid
    staging reads) are stored once by pickup day in a new folder under the
    checkpoint root, which the replay removes when it ends; the rows and
    columns left out are ones every step's staging would drop anyway.  The
    dates come from that copy's day column, so the raw table is scanned
    once.  A step's load keeps only trips dated on or after the fact's
    high-water mark, so the step reads just the days from the mark to
    ``d``: each day's rows are read about twice over the whole replay
    instead of once per step.  Of the fact, too, it reads only the last date.
    Many days hold few trips; one task rolls these up without a shuffle.
    """
    spark = raw.sparkSession
    work_path = scratch_path(spark, "raw_by_pickup_day")  # unique: only this run writes it
    try:
        loadable = raw.where(valid_trip_condition()).select(*VALID_TRIP_INPUT_COLUMNS)
        by_day = store_by_pickup_day(loadable, work_path)
        trips = {r["pickup_day"]: r["count"] for r in by_day.groupBy("pickup_day").count().collect()}

        def step_input(mark: dt.date, day: dt.date) -> DataFrame:
            rows = replay_step_input(by_day, mark, day)
            few = sum(n for d, n in trips.items() if mark <= d <= day) <= ONE_TASK_TRIPS
            return rows.coalesce(1) if few else rows

        for day in sorted(trips):
            load_daily_fact(lambda mark, day=day: step_input(mark, day), warehouse, "route")
    finally:
        _remove_own_scratch(spark, work_path)
    return len(trips)


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load per pickup date in date order, from empty, as a daily schedule runs."""
    warehouse = new_warehouse(spark)
    replay_daily(_raw(spark, tables_dir), warehouse)
    return warehouse.read(DAILY_ROUTES)


def replay_monthly_loads(spark: SparkSession, tables_dir: str,
                         months: tuple[str, ...] = ("2021-01", "2021-02", "2021-03")) -> DataFrame:
    """One load after each monthly ingest, from empty: late rows stay out, future ones block."""
    raw = _raw(spark, tables_dir)
    warehouse = new_warehouse(spark)
    for m in months:
        load_daily_fact(raw.where(F.col("load_month") <= F.lit(m)), warehouse, "route")
    return warehouse.read(DAILY_ROUTES)
