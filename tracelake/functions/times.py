"""Time parsing and UTC bucketing.

Span times travel as ISO-8601 text.  A time parses only when it has the shape
``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an optional ``Z`` or
``+HH:MM``/``-HH:MM`` offset (none means UTC) and names a real instant.
Spark's own cast is more lenient (it takes a bare date or a space separator),
so a regular expression gates it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c: str | Column) -> Column:
    """ISO-8601 text to a timestamp; NULL when the text is not such a time."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(c))


def is_bad_time(c: str | Column) -> Column:
    """True for non-null text that does not parse as an ISO-8601 time."""
    c = _col(c)
    return c.isNotNull() & parse_iso(c).isNull()


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour a timestamp falls in (the session is pinned to UTC)."""
    return F.date_trunc("hour", _col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def arrival_hour(
    year: str = "year", month: str = "month", day: str = "day", hour: str = "hour"
) -> Column:
    """Bronze's arrival partition columns as the UTC hour they name."""
    return F.make_timestamp(
        F.col(year), F.col(month), F.col(day), F.col(hour), F.lit(0), F.lit(0)
    )


def arrival_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    return F.make_date(F.col(year), F.col(month), F.col(day))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end, truncated toward zero.

    Integer arithmetic on microseconds: ``%`` keeps the sign of the dividend,
    so subtracting the remainder truncates toward zero for either sign.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - micros % 1000) / 1000).cast("long")
