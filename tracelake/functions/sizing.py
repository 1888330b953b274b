"""Size-checked broadcast for small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when the table is proven small, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the table is unexpectedly large; a large table then joins by
    shuffle like any other.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
