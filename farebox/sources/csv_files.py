"""Landed monthly CSV files read straight from storage (``output_YYYY-MM.csv.gz``, at any depth).

The files are read as text lines, so that a line which cannot be loaded keeps its text and
its number.  Gzip is not splittable: one file is one task, and many files are read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.values import unquote
from farebox.sources.landing import PICKUP_COLUMN, file_month, normalize_name, split_outside_quotes


class HeaderCollisionError(ValueError):
    """Two header names of one file are equal once normalized."""


class MissingMonthFile(FileNotFoundError):
    """A month in the load range has no landed file."""


def csv_gzip_scan(spark: SparkSession, landing_dir: str, months: Sequence[str]) -> DataFrame:
    """Every line of the months' files: ``line_id`` (ascending within a file), ``file_name``, ``line``.

    A file that is not gzip fails when it is read.
    """
    wanted = "output_{" + ",".join(months) + "}.csv.gz"
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", wanted).text(landing_dir)
    return text.select(F.monotonically_increasing_id().alias("line_id"),
                       F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row a file: its first line's id and its header names, quoted or not; none if it is no trip CSV.

    Lines are only looked at, not sorted: all that is kept of a file is its lines that
    name the pickup column, which is the header but for odd notes.
    """
    header_like = F.when(F.lower("line").contains(PICKUP_COLUMN), F.struct("line_id", "line"))
    found = lines.groupBy("file_name").agg(F.min("line_id").alias("first_id"), F.collect_list(header_like).alias("likely"))
    header = F.get(F.filter("likely", lambda x: x["line_id"] == F.col("first_id")), F.lit(0))["line"]
    names = F.transform(split_outside_quotes(header), lambda x: normalize_name(unquote(F.trim(x))))
    return (found.select("file_name", "first_id", F.coalesce(names, F.array().cast("array<string>")).alias("names"))
            .withColumn("raw_names", F.col("names")).withColumn("is_csv", F.array_contains("names", PICKUP_COLUMN)))


def require_sound_files(headers: DataFrame, months: Sequence[str]) -> None:
    """Raise if a month has no file, or a file no usable header; reads one row a file."""
    problems = headers.select(
        file_month(F.col("file_name")).alias("month"), F.when(~F.col("is_csv"), F.col("file_name")).alias("unnamed"),
        F.when(F.size("names") != F.size(F.array_distinct("names")), F.col("file_name")).alias("collides"))
    found = problems.groupBy("month").agg(F.max("unnamed").alias("unnamed"), F.max("collides").alias("collides")).collect()
    missing = sorted(set(months) - {r["month"] for r in found})
    if missing:
        raise MissingMonthFile(f"no landed file for month(s): {', '.join(missing)}")
    for r in found:
        if r["collides"]:
            raise HeaderCollisionError(f"header names of {r['collides']} are equal once normalized")
        if r["unnamed"]:
            raise ValueError(f"{r['unnamed']} is no trip CSV: its header lacks {PICKUP_COLUMN}")


def months_between(first: str, last: str) -> list[str]:
    """Inclusive ``yyyy-MM`` labels from ``first`` to ``last``."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
