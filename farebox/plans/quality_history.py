"""A history of the 18 declared tests: which month broke which test.

A month is tested once, after its load, and its trips are read once.  Null counts add up
from month to month.  For the unique test each month leaves its trip ids behind, and the
null counts are taken while these are written.  So no earlier trip is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.keys import trip_id
from farebox.operators.suite import declared_null_counts, declared_null_tests_from_raw
from farebox.schema import REPORT_SCHEMA
from farebox.sources.warehouse import Change, Table

HISTORY = Table("quality_history", T.StructType([
    T.StructField("load_month", T.StringType()), *REPORT_SCHEMA.fields[:4],
    T.StructField("new_failures", T.LongType()), T.StructField("passed", T.BooleanType())]), "load_month")
TRIP_IDS = Table("trip_ids", T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("load_month", T.StringType())]), "load_month")

RAW_TRIP_ID = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid")


def newly_repeated_ids(change: Change, month: str) -> int:
    """How many trip ids have more than one row with this month's, and had at most one before."""
    ids = change.read(TRIP_IDS, [m for m in change.parts(TRIP_IDS) if m <= month])
    before = F.sum(F.when(F.col("load_month") < month, F.col("rows")).otherwise(0))
    return (ids.groupBy("trip_id").agg(before.alias("before"), F.sum("rows").alias("total"))
            .where("before < 2 AND total > 1").count())


def record_month(change: Change, rows: DataFrame, month: str) -> None:
    """Test a month's raw ``rows`` and keep the results, on top of the month before.

    A month tested again gets new results; those of later months rest on the old
    ones and are dropped.  A failed test is a result like any other.
    """
    # Ids are written as they come: a shuffle before the write could run tasks again and count their nulls twice.
    nulls, fact_id = Observation("nulls"), trip_id(*RAW_TRIP_ID)
    ids = rows.observe(nulls, *declared_null_counts(fact_trip_id=fact_id)).select(
        fact_id.alias("trip_id"), F.lit(1).cast("long").alias("rows"), F.lit(month).alias("load_month"))
    change.replace(TRIP_IDS, [month], change.write(ids, "load_month", TRIP_IDS.name).get(TRIP_IDS.name, {}))
    for table in (HISTORY, TRIP_IDS):
        change.drop_parts(table, [m for m in list(change.parts(table)) if m > month])

    tests = declared_null_tests_from_raw(rows, fact_trip_id=fact_id, observed=nulls.get).collect()
    found = {(r["relation"], r["check_name"], r["column_name"]): r["failures"] for r in tests}
    found["fact_trips", "unique", "trip_id"] = newly_repeated_ids(change, month)
    previous = max([m for m in change.parts(HISTORY) if m < month], default=None)
    so_far = {tuple(r)[1:4]: r["failures"] for r in change.read(HISTORY, [previous]).collect()} if previous else {}
    results = [(month, *test, n + so_far.get(test, 0), n, not n + so_far.get(test, 0)) for test, n in found.items()]
    written = change.write(rows.sparkSession.createDataFrame(results, HISTORY.schema).coalesce(1), "load_month", HISTORY.name)
    change.replace(HISTORY, [month], written[HISTORY.name])
