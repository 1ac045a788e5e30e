"""Date and time expressions. Timestamps are local wall-clock times, so nothing depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def season(date_col: str) -> Column:
    """Return the season: 1 for December-February, 2 for March-May, 3 for June-August, 4 for September-November."""
    return expr(f"int(month({date_col}) % 12 DIV 3) + 1")


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the month, day of month, day of week (Monday is 0) and season columns for a date."""
    return {
        "month": expr(f"month({date_col})"),
        "day": expr(f"dayofmonth({date_col})"),
        "day_of_week": expr(f"weekday({date_col})"),
        "season": season(date_col),
    }


def day_span(start: str, end: str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return expr(f"datediff({end}, {start}) + 1")


def week_start(ts: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return expr(f"date_sub(date({ts}), weekday({ts}))")


def hour_start(ts: str, bucket_hours: int = 1) -> Column:
    """Truncate a timestamp to the hour, or to a bucket of ``bucket_hours`` hours aligned to midnight."""
    return expr(
        f"timestampadd(HOUR, hour({ts}) - hour({ts}) % {bucket_hours}, date({ts})::timestamp_ntz)"
    )


def to_epoch_micros(ts: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01, without any time zone conversion."""
    return expr(f"({ts} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of ``to_epoch_micros``."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {micros}")
