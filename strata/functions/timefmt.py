"""Timestamp parsing and calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def parse_wall_time(c) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss' into a TIMESTAMP_NTZ wall time.

    Empty strings, other layouts and impossible dates (a 31st in a 30-day month,
    29 February outside leap years) give NULL instead of an error.
    """
    s = F.col(c) if isinstance(c, str) else c

    def part(start: int, length: int, typ: str = "int") -> Column:
        return F.substring(s, start, length).try_cast(typ)

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                  part(18, 2, "decimal(8,6)"))
    return F.when(s.rlike(WALL_TIME_PATTERN), ts)


def epoch_ms_to_date(c) -> Column:
    """UTC calendar date of epoch milliseconds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(col / F.lit(86_400_000)).cast("int"))


def epoch_ms_to_timestamp(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(col)


def epoch_ms_hour(c) -> Column:
    """Instant truncated to its UTC hour."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(F.floor(col / F.lit(3_600_000)) * F.lit(3_600_000))


def monday_of_week(c) -> Column:
    """The Monday on or before a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_sub(col, F.weekday(col))
