"""Spatial imputation of missing days in each city's time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators import spatial
from plumecast.periods import AIR_COVERAGE, Period
from plumecast.plans.inputs import air_days
from plumecast.session import resolve_output_dir
from plumecast.sources.exports import write_table
from plumecast.sources.tables import read_table


def estimate_missing_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = AIR_COVERAGE,
    neighbours: int = 5,
) -> DataFrame:
    """Estimate AQI for each listed city's missing days from its nearest neighbours, and report the accuracy.

    Estimates are written to a separate table and are never used as inputs to other estimates.
    """
    cities = read_table(spark, data_dir, "cities")
    nearest_cities = spatial.find_nearest_cities(cities, neighbours)
    estimates = spatial.estimate_missing_days(
        air_days(spark, data_dir), cities, nearest_cities, period
    )
    return write_table(
        estimates, f"{resolve_output_dir(spark, output_dir)}/estimated_days"
    ).read()
