"""Inclusive date ranges and the default periods used by jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"a period cannot start on {self.start} and end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a ``start:end`` string such as ``2023-01-01:2025-12-31``."""
        start, _, end = text.partition(":")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def holds(self, date_col: str = "obs_date") -> Column:
        """Return a predicate that is true when ``date_col`` falls within the period."""
        return expr(
            f"{date_col} >= DATE '{self.start}' AND {date_col} <= DATE '{self.end}'"
        )


HISTORY = Period(date(2023, 1, 1), date(2025, 12, 31))
HOLDOUT = Period(date(2026, 1, 1), date(2026, 6, 1))
AIR_COVERAGE = Period(HISTORY.start, HOLDOUT.end)
WEATHER_COVERAGE = Period(HISTORY.start, date(2026, 6, 5))
