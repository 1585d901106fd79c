"""Read-only jobs over the raw trip table and the stored daily route fact.

Each job takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it,
except one-row scalars (a high-water mark, a date range) that are collected
so they can be pushed into later scans as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.operators import incremental, profiling, quality, rollups, staging, suite, trips
from farebox.schema import FACT_NOT_NULL_COLUMNS, ROUTE_KEY, STG_VALID_COLUMNS
from farebox.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def _stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_day_facts")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_valid_trips(_raw(spark, tables_dir))


# Staging and facts -----------------------------------------------------------

def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with 11 columns kept and five renamed; every row, no cast."""
    return staging.stage_trips(_raw(spark, tables_dir))


def stage_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips dated by pickup day (the daily fact's input)."""
    return _valid(spark, tables_dir)


def invalid_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips valid-trip staging drops, each with the first rule it breaks."""
    return staging.invalid_trip_rows(_raw(spark, tables_dir))


def trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw trip with its MD5 trip id."""
    return trips.trip_fact(_raw(spark, tables_dir))


# Rollups ----------------------------------------------------------------------

def daily_trip_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and sums per day, vendor, route and payment type."""
    return rollups.daily_trip_rollup(_valid(spark, tables_dir))


def daily_route_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and sums per day and route."""
    return rollups.daily_route_rollup(_valid(spark, tables_dir))


def monthly_route_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and sums per pickup month and route."""
    return rollups.monthly_route_rollup(_valid(spark, tables_dir))


def daily_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, fares, tips and revenue per pickup date."""
    return rollups.daily_revenue_totals(_valid(spark, tables_dir))


def first_group_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One five-key group per route-day, as a first-wins key conflict keeps it."""
    return incremental.first_group_per_route_day(daily_trip_rollup(spark, tables_dir))


def first_group_revenue_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue lost per route-day by keeping only its first group."""
    return incremental.first_group_revenue_loss(daily_trip_rollup(spark, tables_dir))


def duplicate_rollup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, route and payment combinations held by several vendor groups."""
    return quality.duplicate_keys(daily_trip_rollup(spark, tables_dir),
                                  quality.FACT_DUPLICATE_KEY, "group_count")


# Incremental load previews -------------------------------------------------------

def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact's latest trip date, or 1900-01-01 when it is empty."""
    return incremental.high_water_mark(_stored_fact(spark, tables_dir))


def incremental_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged trips dated on or after the stored fact's mark."""
    mark = incremental.mark_value(_stored_fact(spark, tables_dir))
    return incremental.incremental_filter(_valid(spark, tables_dir), mark)


def _route_batch(spark: SparkSession, tables_dir: str):
    fact = _stored_fact(spark, tables_dir)
    mark = incremental.mark_value(fact)
    return incremental.route_batch(_valid(spark, tables_dir), mark), fact, mark


def insert_if_absent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an incremental route-grain load adds: new keys only."""
    batch, fact, mark = _route_batch(spark, tables_dir)
    return incremental.insert_if_absent(batch, fact, mark)


def skipped_existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch route-days skipped because their key is stored, with both counts."""
    batch, fact, mark = _route_batch(spark, tables_dir)
    return incremental.skipped_existing_keys(batch, fact, mark)


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips an incremental load never loads, per date and reason."""
    fact = _stored_fact(spark, tables_dir)
    mark = incremental.mark_value(fact)
    return incremental.late_rows_skipped(_valid(spark, tables_dir), fact, mark)


def enforce_fact_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared constraints of the fact checked on an incremental batch."""
    batch, _, _ = _route_batch(spark, tables_dir)
    return quality.enforce_constraints(batch, FACT_NOT_NULL_COLUMNS, ROUTE_KEY)


# Quality ----------------------------------------------------------------------

def daily_fact_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact's three checks: not empty, no null date, no repeated key."""
    return quality.fact_checks(_stored_fact(spark, tables_dir))


def not_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the 17 declared not-null columns of raw, staging and trip fact."""
    raw = _raw(spark, tables_dir)
    raw_trip_id = trip_id("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                          "pulocationid", "dolocationid")
    return suite.declared_null_tests_from_raw(raw, fact_trip_id=raw_trip_id)


def unique_trip_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trip ids held by more than one trip fact row."""
    return suite.unique_report(trip_fact(spark, tables_dir))


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip id held by more than one trip fact row, with its count."""
    fact = trip_fact(spark, tables_dir).where(F.col("trip_id").isNotNull())
    return quality.duplicate_keys(fact, ["trip_id"], "row_count")


def relations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The named relations declared tests refer to."""
    raw = _raw(spark, tables_dir)
    stg = staging.stage_trips(raw)
    return {"raw_trips": raw, "stg_trips": stg,
            "fact_trips": trips.trip_fact_from_staged(stg),
            "fact_daily_routes": _stored_fact(spark, tables_dir)}


def shared_layers(raw: DataFrame) -> DataFrame:
    """Raw, staging and trip-fact columns side by side over one scan of the raw table.

    The staging and fact layers only rename raw columns (and add the trip
    id), so their tests can share the raw table's scan.
    """
    return raw.select(
        "*",
        F.col("vendorid").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        trip_id("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                "pulocationid", "dolocationid").alias("trip_id"))


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test of the rules table evaluated against the relation it names.

    The rules table is small metadata and is read to the driver to build the
    plan.  Rules on the raw, staging and trip-fact layers run over one shared
    scan of the raw table.
    """
    rules = [r.asDict() for r in read_table(spark, tables_dir, "quality_rules").collect()]
    rels = relations(spark, tables_dir)
    wide = shared_layers(rels["raw_trips"])
    frames = {"raw_trips": wide, "stg_trips": wide, "fact_trips": wide}
    report = suite.run_rules(rules, rels, frames)
    return report.select("rule_id", "relation", "check_name", "column_name", "failures", "passed")


# What a user would ask of the stored fact beyond its declared constraints.
FACT_CHECK_STATEMENTS = {
    "revenue_only_with_trips": "SELECT count_if(trip_count <= 0 AND total_revenue <> 0) = 0 FROM {fact_daily_routes}",
    "no_day_missing": """
        SELECT count(DISTINCT trip_date) > 0,
               count(DISTINCT trip_date) = datediff(max(trip_date), min(trip_date)) + 1
        FROM {fact_daily_routes}""",
    "tips_within_revenue": "SELECT sum(total_tips) <= sum(total_revenue) FROM {fact_daily_routes}",
}


def check_sql_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-written checks of the stored fact; each passes if every value of its first row is true."""
    fact = _stored_fact(spark, tables_dir)
    return quality.union_reports(
        quality.check_sql(spark, name, sql, fact_daily_routes=fact)
        for name, sql in FACT_CHECK_STATEMENTS.items())


# Profiles -------------------------------------------------------------------------

def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and NaN per raw column and load month."""
    return profiling.raw_null_profile(_raw(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return profiling.exact_duplicate_rows(_raw(spark, tables_dir))


def load_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips whose pickup month differs from their file's month."""
    return profiling.load_month_mismatch(_raw(spark, tables_dir))


def future_dated_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips dated after the last loaded month, with their load month."""
    raw = _raw(spark, tables_dir)
    last_month = raw.agg(F.max("load_month")).first()[0]
    valid = staging.stage_valid_trips(raw, "load_month")
    if last_month is None:
        return valid.where(F.lit(False)).select("load_month", *STG_VALID_COLUMNS)
    return profiling.future_dated_pickups(valid, last_month)


def monthly_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid and invalid rows, missing vendor data and valid revenue per load month."""
    return profiling.monthly_load_summary(_raw(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, their share of the month, and revenue per load month and payment type."""
    return profiling.payment_type_mix(_raw(spark, tables_dir))


def settled_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row a trip id, re-sent copies counted once and reversals netted."""
    return trips.settled_trip_fact(_raw(spark, tables_dir))


def reversal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids with both a charge and a negative reversal."""
    return profiling.reversal_pairs(trip_fact(spark, tables_dir))


def approx_distinct_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load month: exact rows and an estimate of distinct trip ids."""
    raw = _raw(spark, tables_dir)
    ids = raw.select("load_month", trip_id("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                           "pulocationid", "dolocationid").alias("trip_id"))
    return profiling.approx_distinct_per_group(ids, "load_month", F.col("trip_id"),
                                               "row_count", "distinct_trip_ids")


def approx_route_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: exact valid rows and an estimate of distinct route-days."""
    return profiling.approx_route_days(_valid(spark, tables_dir))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily route fact against a fresh rollup over the stored dates."""
    stored = _stored_fact(spark, tables_dir)
    lo, hi = stored.agg(F.min("trip_date"), F.max("trip_date")).first()
    valid = _valid(spark, tables_dir)
    if lo is None:
        valid = valid.where(F.lit(False))
    else:
        valid = valid.where(F.col("trip_date").between(F.lit(lo), F.lit(hi)))
    return profiling.fact_reconciliation(stored, rollups.daily_route_rollup(valid))


def trip_duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending before they start or lasting over a day, per load month and vendor."""
    return profiling.trip_duration_anomalies(_raw(spark, tables_dir))


def late_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per load month by months between pickup and delivery."""
    return profiling.late_arrival_lag(_raw(spark, tables_dir))


def flag_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the store-and-forward flag per load month, with the clean value."""
    return profiling.flag_value_variants(_raw(spark, tables_dir))


def pickup_zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's share of the month's valid trips."""
    return profiling.pickup_zone_share(_valid(spark, tables_dir))
