"""Loaders for the cleaned inputs shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumecast.columns import LOOK_BACK_ROWS
from plumecast.operators.panel import build_panel, get_panel_tails
from plumecast.operators.series import distinct_days, filter_by_period
from plumecast.periods import Period
from plumecast.sources.tables import read_table


def air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the daily air quality table."""
    return distinct_days(read_table(spark, data_dir, "daily_air"))


def load_full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel for all dates."""
    return build_panel(
        read_table(spark, data_dir, "daily_air"),
        read_table(spark, data_dir, "daily_weather"),
    )


def load_recent_panel(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    """Load each city's last ``steps`` panel rows, plus the lookback rows needed to compute their features."""
    air, weather = (
        read_table(spark, data_dir, name) for name in ("daily_air", "daily_weather")
    )
    return get_panel_tails(air, weather, steps + LOOK_BACK_ROWS)


def load_isolated_panel(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Load the panel for ``period`` without forward-filling weather from before the period."""
    air, weather = (
        read_table(spark, data_dir, name) for name in ("daily_air", "daily_weather")
    )
    return build_panel(filter_by_period(air, period), filter_by_period(weather, period))


def load_panel_until(spark: SparkSession, data_dir: str, end_date: date) -> DataFrame:
    """Load the panel up to ``end_date``. Later rows cannot affect the result, so they are not read."""
    return load_isolated_panel(spark, data_dir, Period(date.min, end_date))


def load_history_panel(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Load the panel for ``period``, including weather forward-filled from before the period."""
    return filter_by_period(load_panel_until(spark, data_dir, period.end), period)
