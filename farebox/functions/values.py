"""Typing of text fields from landed CSV files.

Each parser returns null for a null token and for a value that does not
convert; callers tell the two apart by checking the raw text, so a bad value
can send its line to quarantine instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in the landed files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Datetimes are written as `yyyy-MM-dd HH:mm:ss`, optionally with a fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


# Numbers are plain decimals; a cast alone would also take forms such as `12d`.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def unquote(col: Column) -> Column:
    """Remove one pair of enclosing double quotes and undouble inner quotes."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    body = F.replace(F.substring(col, F.lit(2), F.length(col) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).otherwise(col)


def null_if_token(col: Column) -> Column:
    """Null for a null token, else the text unchanged."""
    return F.when(col.isNull() | col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def parse_double(col: Column) -> Column:
    """Text to double; null when it does not convert."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def parse_integer(col: Column, as_double: Column | None = None) -> Column:
    """Text to int; integral decimals such as ``2.0`` convert, ``2.5`` does not.

    ``as_double`` may pass the text's double value when it is already computed.
    """
    as_double = parse_double(col) if as_double is None else as_double
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) <= F.lit(2147483647.0))
    return F.when(integral, as_double.cast("long").cast("int"))


def parse_timestamp(col: Column) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; impossible dates give null."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))
