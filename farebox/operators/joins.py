"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of at most this many rows is broadcast.  Callers pass sides whose
# rows are small (a header per file, a key per day and route).
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small, else leave it to a shuffle join.

    The count is one cheap job over a side that is already reduced (one row
    per file or per key); beyond the bound the join falls back to a sort-merge
    join, where adaptive execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
