"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension that is broadcast to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the table is at most ``max_rows`` rows.

    The check reads the (small) dimension once; a larger table is returned
    without the hint, so Spark plans a shuffle join for it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Attach each of ``others`` by all the columns it shares with what is there so far.

    Every row of ``df`` stays; one without a match, or with a null key, gets
    nulls.  A table that repeats a key repeats rows.  One that shares no
    column is an error, not a cross product.
    """
    for other in others:
        keys = [c for c in df.columns if c in other.columns]
        if not keys:
            raise ValueError(f"no column of {other.columns} is among {df.columns}")
        df = df.join(other, keys, "left")
    return df
