"""Strict parsers for external text. Each returns null for malformed input instead of raising.

Spark's casts accept whitespace, exponents and partial dates, so the format is validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit, when

LOCAL_ZONE = "+08:00"

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5]\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. One comparison is enough because Spark sorts NaN above infinity."""
    return expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def decimal_number(text: Column) -> Column:
    """Parse a decimal string such as ``-12.5`` as a double."""
    return when(_full_match(text, r"[+-]?(\d+(\.\d*)?|\.\d+)"), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed string of digits as an int."""
    return when(_full_match(text, r"[+-]?\d+"), text.try_cast("int"))


def calendar_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return when(_full_match(text, DATE_PATTERN), text.try_cast("date"))


def normalize_date(
    text: Column, time_of_day: str = rf"[ T]{HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?"
) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date, ignoring an optional suffix that matches ``time_of_day``."""
    return when(
        _full_match(text, f"{DATE_PATTERN}({time_of_day})?"),
        text.substr(1, 10).try_cast("date"),
    )


def clock_minute(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm`` string as a ``timestamp_ntz``."""
    return when(
        _full_match(text, f"{DATE_PATTERN}T{HOUR_MINUTE_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` followed by ``Z`` or a UTC offset, and convert it to ``LOCAL_ZONE``."""
    is_valid = _full_match(
        text,
        rf"{DATE_PATTERN}T{HOUR_MINUTE_PATTERN}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))",
    )
    source_ts = text.substr(1, 16).try_cast("timestamp_ntz")
    source_tz = text.substr(17, 6)
    return when(
        is_valid,
        convert_timezone(when(is_valid, source_tz), lit(LOCAL_ZONE), source_ts),
    )
