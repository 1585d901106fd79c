"""Recovery drills: interrupt a load at a chosen point, rerun it, return the result.

They show, on real input, that a stopped ingest or daily fact load can simply
be started again: the rerun converges to what one uninterrupted run leaves,
with nothing missing, doubled or half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import daily_fact, ingest
from farebox.plans.landing import LOAD_MONTHS
from farebox.sources.tables import read_table


class SimulatedStop(RuntimeError):
    """Raised to stop a run at a chosen point."""


def _stop(_change) -> None:
    raise SimulatedStop("load stopped after writing, before publishing")


def daily_fact_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a daily route fact load mid-write, rerun it to completion, run it once more."""
    warehouse = daily_fact.seeded_fact(spark, tables_dir)
    raw = read_table(spark, tables_dir, "trip_records")
    try:
        daily_fact.load_daily_fact(raw, warehouse, "route", before_commit=_stop)
    except SimulatedStop:
        pass
    daily_fact.load_daily_fact(raw, warehouse, "route")
    daily_fact.load_daily_fact(raw, warehouse, "route")
    return warehouse.read(daily_fact.DAILY_ROUTES)


def ingest_restart_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the monthly ingest between months and again mid-write, then rerun it."""
    lines = read_table(spark, tables_dir, "landing_lines")
    warehouse = ingest.new_warehouse(spark)
    # A run that stopped between months: only the first month was written.
    ingest.ingest_months(lines, warehouse, LOAD_MONTHS[:1])
    # A run that stops while writing: a task fails partway through the write.
    cutoff = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    failing = lines.withColumn(
        "line", F.when(F.col("line_id") < cutoff, F.col("line"))
        .otherwise(F.raise_error(F.lit("simulated stop while writing")).cast("string")))
    try:
        ingest.ingest_months(failing, warehouse, LOAD_MONTHS)
    except Exception as exc:  # the simulated stop surfaces as a failed Spark job
        if "simulated stop" not in str(exc):
            raise
    ingest.ingest_months(lines, warehouse, LOAD_MONTHS)
    return warehouse.read(ingest.RAW_TRIPS)
