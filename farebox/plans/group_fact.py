"""A typed catalog table of daily trips that keeps every vendor and payment group of a route-day.

Loads are incremental and insert-only like those of the daily route fact, but the key
has five columns, and null equals null in it: rows without a vendor, a location or a
payment type load once, too.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.numbers import cast_to_integer
from farebox.operators import quality
from farebox.operators.incremental import incremental_filter, mark_column
from farebox.operators.rollups import daily_trip_rollup
from farebox.operators.staging import stage_valid_trips
from farebox.schema import FACT_DAILY_ROUTES_COLUMNS, FACT_DAILY_ROUTES_SCHEMA, MEASURE_COLUMNS, TRIP_ROLLUP_KEY
from farebox.session import scratch_path
from farebox.sources import sinks
from farebox.sources.tables import read_table, stored, table_scan

NOT_NULL = ("trip_date", *MEASURE_COLUMNS)
IDS = [c for c in TRIP_ROLLUP_KEY if c != "trip_date"]


def create_group_fact(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the empty table; ``location`` is for sessions whose catalog has no shared folder of its own."""
    columns = sinks.declared_columns(FACT_DAILY_ROUTES_SCHEMA, NOT_NULL, MEASURE_COLUMNS)
    sinks.create_typed_table(spark, name, columns, location=location)


def load_groups(rows: DataFrame, name: str) -> list:
    """Insert the rows whose key the table lacks; returns the three checks made after the write.

    Ids that arrive as floating point are rounded, and one beyond ``int`` fails the load.
    The new rows are written once to a scratch folder and validated there, so the rows
    inserted are exactly the rows checked.
    """
    table = table_scan(rows.sparkSession, name)
    typed = rows.withColumns({c: cast_to_integer(c) for c in IDS})
    same: Column = reduce(Column.__and__, [typed[c].eqNullSafe(table[c]) for c in TRIP_ROLLUP_KEY])
    new = stored(typed.join(table.where(F.col("trip_date") >= mark_column(table)), same, "left_anti")
                 .select(*[c for c in FACT_DAILY_ROUTES_COLUMNS if c in rows.columns]), "new_groups")
    quality.raise_on_failure(quality.enforce_constraints(new, [c for c in NOT_NULL if c in new.columns], TRIP_ROLLUP_KEY),
                             "constraints of the group fact")
    sinks.insert_select(rows.sparkSession, new, name)
    return quality.raise_on_failure(quality.fact_checks(table_scan(rows.sparkSession, name), name, TRIP_ROLLUP_KEY),
                                    "checks of the group fact")


def load_group_fact(raw: DataFrame, name: str) -> list:
    """Load the five-key rollup of the valid trips dated on or after the table's latest date."""
    mark = mark_column(table_scan(raw.sparkSession, name))
    return load_groups(daily_trip_rollup(incremental_filter(stage_valid_trips(raw), mark)), name)


def daily_group_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw trips into a typed table that starts with the stored fact's rows; the whole table afterwards."""
    name = f"daily_groups_{uuid.uuid4().hex[:12]}"
    create_group_fact(spark, name, scratch_path(spark, name))
    load_groups(read_table(spark, tables_dir, "route_day_facts"), name)
    load_group_fact(read_table(spark, tables_dir, "trip_records"), name)
    return table_scan(spark, name)
