"""Track the (city, day) pairs that a stream must recompute for a micro-batch.

A typical batch contains the current hour for nearly every city, plus late rows covering many earlier days for a few
cities. Most cities are therefore unchanged on most of the affected days, and their rows do not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, date_add, explode

from plumecast.session import cached
from plumecast.sources.store import Store

MAX_BROADCAST_DAYS = 1_000_000


@dataclass(frozen=True)
class AffectedCityDays:
    """Up to ``size`` (``city``, ``touched_day``) pairs, held in ``keys``. If ``keys`` is None, all are affected."""

    keys: DataFrame | None = None
    size: int = 0

    def widened(self, days_before: int, days_after: int) -> AffectedCityDays:
        """Expand each affected day to include the preceding ``days_before`` and following ``days_after`` days."""
        if self.keys is None:
            return self
        expanded_day = explode(
            array(
                *[
                    date_add("touched_day", offset)
                    for offset in range(-days_before, days_after + 1)
                ]
            )
        )
        return AffectedCityDays(
            self.keys.withColumn("touched_day", expanded_day),
            self.size * (days_before + 1 + days_after),
        )

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter aggregated rows to those whose city and ``time_col`` date match an affected pair."""
        if self.keys is None:
            return df
        keys_df = broadcast(self.keys) if self.size <= MAX_BROADCAST_DAYS else self.keys
        dated_df = df.withColumn("touched_day", col(time_col).cast("date"))
        return dated_df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)

    def thin_out(self, hours: DataFrame) -> DataFrame:
        """Pre-filter raw hourly rows if that needs no shuffle. Callers must still apply ``select`` afterwards."""
        return self.select(hours, "ts") if self.size <= MAX_BROADCAST_DAYS else hours


@contextmanager
def touched_days(hours: DataFrame, result: Store) -> Iterator[AffectedCityDays]:
    """Yield the (city, day) pairs in ``hours``. If ``result`` does not exist yet, all pairs count as affected."""
    if not result.exists:
        yield AffectedCityDays()
        return
    with cached(
        hours.selectExpr("city", "date(ts) AS touched_day").distinct()
    ) as keys_df:
        yield AffectedCityDays(keys_df, keys_df.count())
