"""Aggregate expressions with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a wide decimal so that the result does not depend on the
# order in which partial sums meet; it is stored back as double.
MONEY_SUM_TYPE = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of non-null amounts, NULL when there are none."""
    return F.sum(_col(c).cast(MONEY_SUM_TYPE)).cast("double")


def long_sum(c: str | Column) -> Column:
    """Sum of non-null counts as bigint, NULL when there are none."""
    return F.sum(_col(c).cast("long"))


def nearest_rank(c: str | Column, p: float) -> Column:
    """The value at position ceil(p * n) of the n non-null values, ascending.

    ``percentile_disc`` is exact and returns an observed value; its partial
    aggregate is a map of value to count, so it merges map-side like a sum.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {_sql_name(c)})")


def latency_percentiles(c: str) -> list[Column]:
    """Nearest-rank p50, p95 and p99 of a column of milliseconds.

    All three index one ``percentile_disc`` over the same list of ranks, which
    Spark computes once, with one map of values per group.
    """
    ranks = F.expr(f"percentile_disc(array(0.5, 0.95, 0.99)) WITHIN GROUP (ORDER BY {_sql_name(c)})")
    return [ranks[i].cast("long").alias(f"latency_{p}_ms") for i, p in enumerate(("p50", "p95", "p99"))]


def _sql_name(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("nearest_rank takes a column name")
    return f"`{c}`"
