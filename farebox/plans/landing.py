"""Jobs over the landed CSV lines: parsing, quarantine and landing inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import landing
from farebox.sources.tables import read_table

# The months the monthly ingest loads.
LOAD_MONTHS = ("2021-01", "2021-02", "2021-03")


class MissingMonthFile(FileNotFoundError):
    """A month in the load range has no landed file."""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def parse_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows, one per loadable data line, bound by each file's header."""
    return landing.parse_landing_csv(_lines(spark, tables_dir))


def landing_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot be loaded, with the reason and first bad column."""
    return landing.landing_bad_lines(_lines(spark, tables_dir))


def not_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not trip CSV (such as saved error pages)."""
    return landing.not_csv_files(_lines(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header names, normalized, with collisions flagged."""
    return landing.normalize_headers(_lines(spark, tables_dir))


def landing_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeated within one file (a re-sent chunk)."""
    return landing.landing_repeated_lines(_lines(spark, tables_dir))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: month, feed, line counts, loadable and bad data lines."""
    return landing.landing_file_inventory(_lines(spark, tables_dir))


def missing_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds and months of the load range with no landed file."""
    return landing.missing_month_files(_lines(spark, tables_dir), LOAD_MONTHS)


def require_month_files(lines: DataFrame, months) -> None:
    """Raise when any month has no landed file from any feed."""
    present = {r[0] for r in landing.month_files(lines, months)
               .select(landing.file_month(F.col("file_name"))).distinct().collect()}
    missing = [m for m in months if m not in present]
    if missing:
        raise MissingMonthFile(f"no landed file for month(s): {', '.join(missing)}")


def scan_month(lines: DataFrame, month: str) -> DataFrame:
    """Typed rows of every landed file of one month; a month with no file is an error."""
    require_month_files(lines, [month])
    return landing.parse_landing_csv(landing.month_files(lines, [month]))


def month_file_scan(spark: SparkSession, tables_dir: str, month: str = "2021-02") -> DataFrame:
    """All landed files of one month as typed trip rows."""
    return scan_month(_lines(spark, tables_dir), month)
