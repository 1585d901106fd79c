"""Numeric expressions and aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_to_integer(col: Column | str) -> Column:
    """Round a floating or wide integer id to ``int``; a bare cast would truncate.

    Overflow raises under ANSI mode rather than wrapping.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast("double")).cast("int")


def sum_or_zero(col: Column | str) -> Column:
    """SUM ignoring nulls, 0 when every value is null; a NaN makes it NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def count_rows() -> Column:
    """COUNT(*): every row of the group, including rows with null measures."""
    return F.count(F.lit(1))
