"""Landed monthly CSV files, held as a table of text lines.

Each landed file is a set of rows ``(line_id, file_name, line_number, line)``;
line 1 is the file's header.  Parsing is distributed line by line: the
headers (one small row per file) are joined onto the data lines, each line is
split and its fields bound to columns by the file's own header names, never
by position.  Every step is a built-in expression, so parsing runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.values import (null_if_token, parse_double, parse_integer,
                                      parse_timestamp, unquote)
from farebox.operators.joins import broadcast_if_small
from farebox.operators.profiling import rows_of_hashes
from farebox.schema import (KNOWN_RAW_COLUMNS, RAW_INT_COLUMNS, RAW_STRING_COLUMNS,
                            RAW_TIMESTAMP_COLUMNS)

MONTH_IN_NAME = r"(?:^|/)output_(\d{4}-\d{2})\.csv\.gz$"
PICKUP_COLUMN = "tpep_pickup_datetime"


def normalize_name(col: Column) -> Column:
    """Header name with outer white space removed and lowercased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def split_outside_quotes(line: Column) -> Column:
    """Fields of a line, split at the commas outside double quotes; an unclosed quote runs to the line's end."""
    mark = "\uffff"   # a code point that is never a character
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(mark))).otherwise(part))
    return F.split(F.array_join(parts, '"'), mark, -1)


def file_month(file_name: Column) -> Column:
    """``YYYY-MM`` of a file named ``.../output_YYYY-MM.csv.gz``, else null."""
    m = F.regexp_extract(file_name, MONTH_IN_NAME, 1)
    return F.when(m != "", m)


def file_feed(file_name: Column) -> Column:
    """The part of a file name before its last slash."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, raw and normalized names, and whether it is trip CSV."""
    raw_names = F.split(F.col("line"), ",", -1)
    return (lines.where(F.col("line_number") == 1)
            .select("file_name", F.col("line").alias("header"), raw_names.alias("raw_names"))
            .withColumn("names", F.transform("raw_names", normalize_name))
            .withColumn("is_csv", F.array_contains("names", PICKUP_COLUMN)))


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per file and header position, with collisions after normalization."""
    exploded = file_headers(lines).select(
        "file_name", "names", F.posexplode("raw_names").alias("pos", "raw_name"))
    name = normalize_name(F.col("raw_name"))
    same = F.size(F.filter("names", lambda n: n == name))
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("field_position"), "raw_name",
        name.alias("column_name"), (same > 1).alias("collides"))


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread lines over every core when the source has fewer splits than cores.

    Parsing is CPU-bound; a source of one large file (one split) would
    otherwise parse on a single core.  A large input already has many
    splits and is left as it is.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def split_fields(line: Column) -> Column:
    """Fields of a data line: comma separated, double-quote quoting."""
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)) \
        .otherwise(split_outside_quotes(line))


def _type_group(col_name: str) -> str:
    if col_name in RAW_INT_COLUMNS:
        return "int"
    if col_name in RAW_TIMESTAMP_COLUMNS:
        return "timestamp"
    if col_name in RAW_STRING_COLUMNS:
        return "string"
    return "double"


# Steps from a field's text to its value.  An integer's number is a step of its own, as
# Spark would match and convert the text again wherever the next step uses it.
_PARSERS = {
    "int": (lambda x: parse_double(x), lambda number: parse_integer(number, as_double=number)),
    "double": (lambda x: parse_double(x),),
    "timestamp": (lambda x: parse_timestamp(x),),
}


def parse_data_lines(lines: DataFrame, columns: Sequence[str] = KNOWN_RAW_COLUMNS,
                     headers: DataFrame | None = None, all_lines: bool = False) -> DataFrame:
    """Bind and type every data line of every trip-CSV file.

    Output: line_id, file_name, line_number, line, ``status`` (``ok``,
    ``field_count`` or ``bad_value``), ``bad_column`` and one typed column per
    name in ``columns``.  A value is bad when its text is not a null token
    and does not convert; ``bad_column`` is the first such column in the
    file's header order.

    Fields are cleaned, picked and converted by array-wide lambdas (one per
    step and type), so the generated code stays the same small size however
    many columns a file has, and every value is computed once per line.

    With ``all_lines`` every input line is kept, with an ``is_csv`` flag of
    its file; header lines and lines of files that are not trip CSV get a
    null status.
    """
    columns = list(columns)
    headers = file_headers(lines) if headers is None else headers
    hdr = (headers if all_lines else headers.where("is_csv")).select(
        "file_name", "names", "is_csv", F.size("raw_names").alias("__width"),
        F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in columns]).alias("__pos"))
    if all_lines:
        data = spread_for_parsing(lines)
        joined = data.join(broadcast_if_small(hdr), "file_name", "left")
        parse_me = (F.col("line_number") > 1) & F.coalesce(F.col("is_csv"), F.lit(False))
        joined = joined.withColumn("__pos", F.when(parse_me, F.col("__pos"))) \
            .withColumn("is_csv", F.coalesce(F.col("is_csv"), F.lit(False)))
    else:
        data = spread_for_parsing(lines.where(F.col("line_number") > 1))
        joined = data.join(broadcast_if_small(hdr), "file_name", "inner")
    base = ["line_id", "file_name", "line_number", "line", "names", "is_csv"]

    # One lambda cleans every field of the line (unquote, then null tokens).
    clean = F.transform(F.transform(split_fields(F.col("line")), unquote), null_if_token)
    split = joined.select(*base, "__pos", "__width", clean.alias("__fields"))
    # The text of each wanted column, in ``columns`` order (null when absent).
    picked = split.select(
        *base, "__pos", (F.size("__fields") == F.col("__width")).alias("__width_ok"),
        F.array(*[F.when(F.col("__pos")[i] > 0, F.try_element_at("__fields", F.col("__pos")[i]))
                  for i in range(len(columns))]).alias("__txt"))
    groups: dict[str, list[int]] = {}
    for i, c in enumerate(columns):
        groups.setdefault(_type_group(c), []).append(i)
    converted = [
        reduce(F.transform, _PARSERS[g], F.array(*[F.col("__txt")[i] for i in idx])).alias(f"__{g}")
        for g, idx in groups.items() if g != "string"]
    typed = picked.select(*base, "__pos", "__width_ok", "__txt", *converted)

    values = []
    for g, idx in groups.items():
        for k, i in enumerate(idx):
            v = F.col("__txt")[i] if g == "string" else F.col(f"__{g}")[k]
            values.append((i, v.alias(columns[i])))
    values = [v for _, v in sorted(values, key=lambda t: t[0])]
    fail_positions = [F.when(F.col("__txt")[i].isNotNull() & F.col(f"__{g}")[k].isNull(),
                             F.col("__pos")[i])
                      for g, idx in groups.items() if g != "string" for k, i in enumerate(idx)]
    first_bad = F.least(*fail_positions) if len(fail_positions) > 1 else (
        fail_positions[0] if fail_positions else F.lit(None).cast("int"))
    flagged = typed.select(*base, "__pos", "__width_ok", first_bad.alias("__bad_pos"), *values)
    status = (F.when(F.col("__pos").isNull(), F.lit(None).cast("string"))
              .when(~F.col("__width_ok"), "field_count")
              .when(F.col("__bad_pos").isNotNull(), "bad_value")
              .otherwise("ok"))
    bad_column = F.when(F.col("__width_ok") & F.col("__bad_pos").isNotNull(),
                        F.element_at("names", F.col("__bad_pos")))
    return flagged.select("line_id", "file_name", "line_number", "line", "is_csv",
                          status.alias("status"), bad_column.alias("bad_column"), *columns)


def rows_where(parsed: DataFrame, condition: Column, *cols: Column | str) -> DataFrame:
    """``cols`` of the parsed lines meeting ``condition``.

    Expressed as a generator (each line yields zero or one row) rather than
    a filter: Catalyst would push a filter on the parse status down through
    the parsing projections, evaluating the whole parse again inside the
    condition; a generator keeps the parse computed once per line.
    """
    packed = F.filter(F.array(F.struct(*cols)), lambda _: condition)
    return parsed.select(F.inline(packed))


def parse_landing_csv(lines: DataFrame) -> DataFrame:
    """Typed trip rows, one per loadable data line of every trip-CSV file."""
    parsed = parse_data_lines(lines, KNOWN_RAW_COLUMNS)
    return rows_where(parsed, F.col("status") == "ok", "file_name", "line_number", *KNOWN_RAW_COLUMNS)


def landing_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines of trip-CSV files that cannot be loaded, with the reason."""
    parsed = parse_data_lines(lines, KNOWN_RAW_COLUMNS)
    return rows_where(parsed, F.col("status") != "ok", "line_id", "file_name", "line_number",
                      F.col("status").alias("reason"), "bad_column", "line")


def not_csv_files(lines: DataFrame) -> DataFrame:
    """Files whose header does not name a pickup time: saved error pages and the like.

    The first lines alone tell which files these are; only their lines are counted.
    """
    first = (lines.where(F.col("line_number") == 1).groupBy("file_name").agg(F.max("line").alias("first_line"))
             .withColumnRenamed("file_name", "found"))
    names = F.transform(F.split("first_line", ",", -1), normalize_name)
    others = first.where(F.col("first_line").isNotNull() & ~F.array_contains(names, PICKUP_COLUMN))
    return (lines.select("file_name").join(broadcast_if_small(others), F.col("file_name").eqNullSafe(F.col("found")))
            .groupBy("file_name", "first_line").agg(F.count(F.lit(1)).alias("line_count"))
            .select("file_name", "line_count", "first_line"))


def normalize_headers(lines: DataFrame) -> DataFrame:
    """Every header field of every file, normalized, with collision flags."""
    return header_fields(lines)


def landing_repeated_lines(lines: DataFrame) -> DataFrame:
    """Data lines occurring more than once within one file; of the others only hashes are shuffled."""
    data = lines.where(F.col("line_number") > 1).select("file_name", "line", "line_number")
    likely = rows_of_hashes(data, ["file_name", "line"], F.count(F.lit(1)).alias("n"), where=F.col("n") > 1)
    return (likely.groupBy("file_name", "line")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min("line_number").alias("first_line_number"))
            .where(F.col("occurrences") > 1))


def landing_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: month, feed, line counts, and data lines that load or fail.

    Every line is parsed once (lines of files that are not trip CSV, and
    header lines, get no status) and one aggregation per file counts lines
    and outcomes together.
    """
    parsed = parse_data_lines(lines, KNOWN_RAW_COLUMNS, all_lines=True)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("line_number") > 1).alias("data_lines"),
        F.coalesce(F.max("is_csv"), F.lit(False)).alias("is_csv"),
        F.count_if(F.col("status") == "ok").alias("loaded_lines"),
        F.count_if(F.col("status").isin("field_count", "bad_value")).alias("bad_lines"))
    return per_file.select(
        "file_name", file_feed(F.col("file_name")).alias("feed"),
        file_month(F.col("file_name")).alias("load_month"), "line_count", "data_lines", "is_csv",
        F.col("loaded_lines").cast("long").alias("loaded_lines"),
        F.col("bad_lines").cast("long").alias("bad_lines"))


def month_files(lines: DataFrame, months: Sequence[str]) -> DataFrame:
    """Lines of the files named for any of ``months``, from every feed.

    The month inside the name cannot reach the scan as a filter, but that the name holds it can.
    """
    holds_month = reduce(or_, [F.col("file_name").contains(m) for m in months], F.lit(False))
    return lines.where(holds_month & file_month(F.col("file_name")).isin(*months))


def missing_month_files(lines: DataFrame, months: Sequence[str]) -> DataFrame:
    """(feed, month) pairs in range for which the feed sent no file.

    One aggregation per feed collects the months it has files for (a set
    bounded by the calendar, not by the data).
    """
    wanted = F.array(*[F.lit(m) for m in months])
    file_name = F.col("file_name")
    expected_name = F.concat(file_feed(file_name), F.lit("/output_"), file_month(file_name),
                             F.lit(".csv.gz"))
    per_feed = (lines.select(file_feed(file_name).alias("feed"),
                             F.when(file_name == expected_name, file_month(file_name)).alias("month"))
                .groupBy("feed").agg(F.collect_set("month").alias("present")))
    return per_feed.select("feed", F.explode(F.array_except(wanted, F.col("present"))).alias("load_month"))

