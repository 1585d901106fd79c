"""Date expressions.  Times are wall-clock ``timestamp_ntz`` values, so no
conversion ever depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_to_date(col: Column | str) -> Column:
    """Calendar date of a wall-clock datetime (a trip belongs to its pickup date)."""
    return F.col(col).cast("date") if isinstance(col, str) else col.cast("date")


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date or datetime; names a monthly batch."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def month_end(label: Column | str) -> Column:
    """Last calendar day of the month named by a ``yyyy-MM`` label."""
    c = F.col(label) if isinstance(label, str) else label
    return F.last_day(F.to_date(F.concat(c, F.lit("-01"))))
