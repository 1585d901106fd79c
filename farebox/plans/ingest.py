"""Monthly ingest: landed CSV lines -> the raw trip table, by load month.

A load parses every line once and writes it once: to the raw table, or to the
quarantine with the reason why it cannot be loaded.  One commit then replaces the
loaded months in both, so a rerun or a reload leaves the tables as one clean run
would, also when a new file has no good line or no bad one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.plans.landing import LOAD_MONTHS, require_month_files
from farebox.schema import (KNOWN_RAW_COLUMNS, NOTED_TRIPS_SCHEMA, QUARANTINE_SCHEMA, RAW_COLUMNS, RAW_TABLE_COLUMNS,
                            RAW_TABLE_SCHEMA)
from farebox.session import scratch_path
from farebox.sources import csv_files, landing, sinks
from farebox.sources.tables import read_table, stored
from farebox.sources.warehouse import Change, Table, Warehouse, run_change

log = logging.getLogger(__name__)

RAW_TRIPS = Table("raw_trips", RAW_TABLE_SCHEMA, "load_month")
NOTED_TRIPS = Table("raw_trips", NOTED_TRIPS_SCHEMA, "load_month")      # the raw table where trips carry notes
QUARANTINE = Table("quarantined_lines", QUARANTINE_SCHEMA, "load_month")


def parse_month_files(lines: DataFrame, months: Sequence[str]) -> DataFrame:
    """Every data line of the months' trip-CSV files, typed to the raw schema, with status."""
    selected = landing.month_files(lines, months)
    parsed = landing.parse_data_lines(selected, RAW_COLUMNS)
    return parsed.withColumn("load_month", landing.file_month(F.col("file_name")))


def parse_landed_files(spark: SparkSession, landing_dir: str, months: Sequence[str],
                       columns: Sequence[str] = (*KNOWN_RAW_COLUMNS, "trip_note")) -> DataFrame:
    """The same for the gzip files below ``landing_dir``; fails if a month has none, or a file no usable header."""
    lines = csv_files.csv_gzip_scan(spark, landing_dir, months)
    headers = stored(csv_files.file_headers(lines), "file_headers")
    csv_files.require_sound_files(headers, months)
    numbered = lines.join(broadcast_if_small(headers.select("file_name", "first_id")), "file_name").withColumn(
        "line_number", (F.col("line_id") - F.col("first_id") + 1).cast("int")).drop("first_id")
    parsed = landing.parse_data_lines(numbered, columns, headers=headers.drop("first_id"))
    open_quote = F.size(F.split("line", '"', -1)) % 2 == 0
    return (parsed.withColumn("status", F.when(open_quote, "open_quote").otherwise(F.col("status")))
            .withColumn("load_month", landing.file_month(F.col("file_name"))))


def loadable_rows(parsed: DataFrame) -> DataFrame:
    """Typed raw rows of the lines that load."""
    return landing.rows_where(parsed, F.col("status") == "ok", *RAW_TABLE_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Lines that do not load, with file, line number and reason."""
    return landing.rows_where(
        parsed, F.col("status") != "ok", "line_id", "file_name", "line_number",
        F.col("status").alias("reason"), "bad_column", "line", "load_month")


def replace_months(change: Change, parsed: DataFrame, months: Sequence[str], table: Table = RAW_TRIPS) -> dict[str, int]:
    """Let the months hold the parsed lines, in the raw table and the quarantine; returns rows loaded per month.

    One write serves both tables, and counts the rows as they pass.
    """
    loads = F.col("status") == "ok"
    values = [F.when(loads, F.col(c)).alias(c) if c in parsed.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
              for c in table.schema.fieldNames() if c != table.part]
    faults = [F.when(~loads, F.col("status" if c == "reason" else c)).alias(c)
              for c in QUARANTINE.schema.fieldNames() if c != QUARANTINE.part]
    obs = Observation("rows_loaded")
    rows = parsed.select(*values, *faults, "load_month", F.when(loads, table.name).otherwise(QUARANTINE.name).alias("goes_to"))
    counted = rows.observe(obs, *[F.count_if((F.col("load_month") == m) & (F.col("goes_to") == table.name)).alias(m) for m in months])
    folders = change.write(counted, "load_month", F.col("goes_to"))
    for target in (table, QUARANTINE):
        change.replace(target, months, folders.get(target.name, {}))
    counts = {m: int(obs.get[m]) for m in months}
    for m, n in counts.items():
        change.note(table, m, rows=n)
        log.info("loaded %d rows for %s into %s", n, m, table.name)
    return counts


def ingest_months(lines: DataFrame, warehouse: Warehouse, months: Sequence[str] = LOAD_MONTHS) -> dict[str, int]:
    """Load the landed files of ``months``, held as a table of lines; returns rows loaded per month.

    Fails before writing when a month has no file from any feed.
    """
    require_month_files(lines, months)
    parsed = parse_month_files(lines, months)
    return run_change(warehouse, lambda change: replace_months(change, parsed, months))


def ingest_landed_files(spark: SparkSession, landing_dir: str, warehouse: Warehouse, months: Sequence[str] = LOAD_MONTHS,
                        table: Table = NOTED_TRIPS, post_load_sql: str | None = None) -> tuple[dict[str, int], DataFrame | None]:
    """Load the months' ``output_YYYY-MM.csv.gz`` files; returns rows loaded per month and the hook's result.

    ``post_load_sql`` is the user's SQL over the loaded table, which ``{raw_trips}`` names.
    It runs after the commit: if it fails, the loaded rows stay.
    """
    columns = [c for c in table.schema.fieldNames() if c != table.part]
    parsed = parse_landed_files(spark, landing_dir, months, columns)
    counts = run_change(warehouse, lambda change: replace_months(change, parsed, months, table))
    return counts, run_hook(spark, post_load_sql, warehouse.read(table)) if post_load_sql else None


def run_hook(spark: SparkSession, sql: str, raw: DataFrame) -> DataFrame:
    """Run a post-load hook to its end and return its stored result."""
    return stored(sinks.post_load_sql(spark, sql, raw_trips=raw), "post_load")


def append_month(lines: DataFrame, warehouse: Warehouse, month: str) -> int:
    """Plain append of one month's loadable lines by column name (duplicates kept)."""
    require_month_files(lines, [month])
    rows = loadable_rows(parse_month_files(lines, [month]))
    return run_change(warehouse, lambda change: sinks.append_table(rows, change, RAW_TRIPS))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse under the session's shared checkpoint folder."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def seeded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse whose raw table holds the stored trips; the input folder is read-only."""
    warehouse = new_warehouse(spark)
    run_change(warehouse, lambda change: sinks.append_table(read_table(spark, tables_dir, "trip_records"), change, RAW_TRIPS))
    return warehouse


# Jobs -------------------------------------------------------------------------

def ingest_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load 2021-01..2021-03 into a fresh raw table (and quarantine); return the table."""
    warehouse = new_warehouse(spark)
    ingest_months(_lines(spark, tables_dir), warehouse)
    return warehouse.read(RAW_TRIPS)


def rows_loaded_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the monthly ingest writes per load month, counted during the write."""
    counts = ingest_months(_lines(spark, tables_dir), new_warehouse(spark))
    return spark.createDataFrame(sorted(counts.items()), "load_month string, rows_loaded bigint")


def reload_one_month(spark: SparkSession, tables_dir: str, month: str = "2021-02") -> DataFrame:
    """Ingest all months, then reload one; only that month's files change."""
    lines = _lines(spark, tables_dir)
    warehouse = new_warehouse(spark)
    ingest_months(lines, warehouse)
    ingest_months(lines, warehouse, [month])
    return warehouse.read(RAW_TRIPS)


def ingest_append(spark: SparkSession, tables_dir: str, month: str = "2021-01") -> DataFrame:
    """Append one month's landed files to a copy of the raw table twice, as a retried
    plain append does: nothing is deduplicated, so the month's rows appear twice."""
    warehouse = seeded_warehouse(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    for _ in range(2):
        append_month(lines, warehouse, month)
    return warehouse.read(RAW_TRIPS)


# Default hook run after an ingest: a per-month summary of what was loaded.
POST_LOAD_SQL = """
SELECT load_month,
       COUNT(*) AS rows_loaded,
       COUNT(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS pickup_days,
       MIN(tpep_pickup_datetime) AS first_pickup,
       MAX(tpep_pickup_datetime) AS last_pickup
FROM {raw_trips}
GROUP BY load_month
"""


def post_load_transform(spark: SparkSession, tables_dir: str, sql: str = POST_LOAD_SQL) -> DataFrame:
    """Load the raw trips, then run user SQL over the loaded table; ``{raw_trips}`` names it."""
    return run_hook(spark, sql, seeded_warehouse(spark, tables_dir).read(RAW_TRIPS))
