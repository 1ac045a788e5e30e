"""A stored panel that is updated incrementally with new, late-arriving and revised daily records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub

from plumecast.columns import DAY_KEY
from plumecast.operators.panel import fill_weather, join_weather_by_city, join_weather
from plumecast.operators.series import repartition_by_city, newest_rows
from plumecast.session import materialize_table
from plumecast.sources.daily_stores import (
    SeriesStore,
    read_days_since,
    open_month_store,
    month_partition_filter,
)
from plumecast.sources.store import Store


def get_earliest_change_dates(changes_df: DataFrame) -> DataFrame:
    """Return the date of each city's earliest new or revised record as ``since``."""
    return changes_df.groupBy("city").agg(F.min("obs_date").alias("since"))


class RollingPanel:
    """The gap-filled panel, partitioned by month. To recover from an interrupted run, reapply the same records."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = open_month_store(spark, path)

    @property
    def exists(self) -> bool:
        """Whether the panel has been built."""
        return self._rows.exists

    def read(self) -> DataFrame:
        """Read all rows, including the ``weather_filled`` column."""
        return self._rows.read()

    def day_counts(self) -> DataFrame:
        """Return the row count per city as ``days``. Only the ``city`` column is scanned."""
        return self._rows.scan().groupBy("city").agg(count("*").alias("days"))

    def with_lead_in(self, start_dates_df: DataFrame, lead_rows: int) -> DataFrame:
        """Return each city's rows from ``since`` onward plus ``lead_rows`` lookback rows, with ``since`` attached."""
        return (
            self._lead_in(start_dates_df, lead_rows)
            .unionByName(read_days_since(self._rows, start_dates_df))
            .join(start_dates_df, "city")
        )

    def rebuild(self, daily_df: DataFrame) -> None:
        """Rebuild the panel from ``daily_df``: all air quality rows, joined with their weather where available."""
        self._rows.replace(fill_weather(repartition_by_city(daily_df)))

    def refill(self, daily_df: DataFrame, start_dates_df: DataFrame) -> None:
        """Gap-fill and upsert all of each city's rows from ``since`` onward. Only changed months are rewritten."""
        existing_df = self.with_lead_in(start_dates_df, lead_rows=1)
        lookback_df = existing_df.filter("obs_date < since").drop("weather_filled")
        filled_df = fill_weather(
            repartition_by_city(
                lookback_df.unionByName(daily_df.join(start_dates_df, "city"))
            )
        ).filter("obs_date >= since")
        self._rows.upsert(
            filled_df.select(existing_df.columns).subtract(existing_df).drop("since"),
            DAY_KEY,
        )

    def follow(
        self, air_store: Store, weather_df: DataFrame, start_dates_df: DataFrame
    ) -> None:
        """Sync with the monthly ``air_store`` from each city's start date onward, given the full weather history."""
        if not self.exists:
            SeriesStore(air_store.spark, self._rows.path).replace(
                fill_weather(join_weather_by_city(air_store.read(), weather_df))
            )
            self._rows = open_month_store(air_store.spark, self._rows.path)
        elif earliest_date := start_dates_df.agg(F.min("since")).first()[0]:
            recent_weather_df = weather_df.filter(col("obs_date") >= earliest_date)
            self.refill(
                join_weather(
                    read_days_since(air_store, start_dates_df),
                    recent_weather_df,
                    start_dates_df,
                ),
                start_dates_df,
            )

    def _lead_in(self, start_dates_df: DataFrame, num_rows: int) -> DataFrame:
        """Return each city's last ``num_rows`` rows before its ``since`` date.

        The keys of the preceding few weeks are scanned first. Older monthly partitions are scanned only for cities
        with too few rows in that range: new cities and those with a reporting gap.
        """

        def get_latest_keys(
            cities_df: DataFrame, partition_filter: Column
        ) -> DataFrame:
            keys_df = (
                self._rows.scan()
                .filter(partition_filter)
                .select(*DAY_KEY)
                .join(cities_df, "city")
                .filter("obs_date < since")
            )
            return materialize_table(newest_rows(keys_df, num_rows).select(*DAY_KEY))

        lookback_dates_df = start_dates_df.withColumn(
            "since", date_sub("since", num_rows + 7)
        )
        keys_df = get_latest_keys(
            start_dates_df, month_partition_filter(self._rows, lookback_dates_df)
        )
        incomplete_cities_df = start_dates_df.join(
            keys_df.groupBy("city").count().filter(col("count") == num_rows),
            "city",
            "left_anti",
        )
        if not incomplete_cities_df.isEmpty():
            keys_df = keys_df.union(
                get_latest_keys(
                    incomplete_cities_df,
                    month_partition_filter(
                        self._rows, incomplete_cities_df, earlier=True
                    ),
                )
            )
        return self._rows.read(self._rows.within(self._rows.parts_of(keys_df))).join(
            keys_df, list(DAY_KEY), "left_semi"
        )
