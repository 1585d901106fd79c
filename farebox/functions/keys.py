"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def text_or_empty(col: Column | str) -> Column:
    """The value as text, or the empty string when it is null.

    Integers print as decimal digits and ``timestamp_ntz`` values as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is nonzero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the parts' text joined by two pipes; never null.

    ``concat_ws`` skips nulls, so each part is made non-null first; otherwise
    a null part would shift the separators and collide with other keys.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[text_or_empty(c) for c in cols]))


def trip_id(vendor: Column | str = "vendor_id",
            pickup: Column | str = "pickup_datetime",
            dropoff: Column | str = "dropoff_datetime",
            pickup_location: Column | str = "pickup_location_id",
            dropoff_location: Column | str = "dropoff_location_id") -> Column:
    """The trip fact's key: vendor, pickup time, dropoff time, both zones, in that order."""
    return surrogate_key(vendor, pickup, dropoff, pickup_location, dropoff_location)
