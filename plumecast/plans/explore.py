"""Exploratory analysis of the stored daily tables: rankings, trends, profiles and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.aqi import POLLUTED_AQI_THRESHOLD
from plumecast.operators import correlations, explore, quality, synchrony
from plumecast.operators.rollup import compute_sub_indices
from plumecast.operators.series import distinct_days
from plumecast.operators.trends import compute_adjusted_trends
from plumecast.plans.inputs import air_days
from plumecast.session import cached, resolve_output_dir, run_concurrently
from plumecast.sources.exports import write_table
from plumecast.sources.tables import read_table


def _read_days_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return air_days(spark, data_dir), read_table(spark, data_dir, "cities")


def write_exploration(
    air_df: DataFrame, cities_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the trends, city ranking and correlation matrix for deduplicated daily rows, and return the trends."""
    with cached(air_df):
        trends_table, *_ = run_concurrently(
            air_df.sparkSession,
            lambda: write_table(
                explore.compute_featured_trends(air_df, cities_df),
                f"{output_dir}/trends",
                ["obs_date", "city"],
            ),
            lambda: write_table(
                explore.rank_cities(air_df, cities_df), f"{output_dir}/city_ranking"
            ),
            lambda: write_table(
                correlations.correlation_matrix(air_df), f"{output_dir}/correlations"
            ),
        )
    return trends_table.read()


def explore_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration tables, and return each featured city's AQI with its province's range and mean."""
    return write_exploration(
        *_read_days_and_cities(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities from cleanest to most polluted by mean AQI, overall and within their province."""
    return explore.rank_cities(*_read_days_and_cities(spark, data_dir))


def daily_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's daily AQI range and mean, with its cleanest and most polluted city."""
    return explore.daily_envelope(*_read_days_and_cities(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each province's air quality by year and season, with subtotals."""
    return explore.seasonal_profile(*_read_days_and_cities(spark, data_dir))


def dominant_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which pollutant drives the AQI in each province and season."""
    return explore.dominant_pollutants(*_read_days_and_cities(spark, data_dir))


def pollutant_sub_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's AQI sub-index for every daily row, and identify the dominant pollutant."""
    return compute_sub_indices(air_days(spark, data_dir)).drop("top_index")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly mean AQI year over year and against its trailing 12 months."""
    return explore.monthly_trend(air_days(spark, data_dir))


def band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's days per year in the five air quality bands."""
    return explore.band_days(air_days(spark, data_dir))


def pollution_episodes(
    spark: SparkSession, data_dir: str, threshold: int = POLLUTED_AQI_THRESHOLD
) -> DataFrame:
    """Find every run of consecutive days with AQI at or above ``threshold``, with its length and peak."""
    polluted_df = read_table(spark, data_dir, "daily_air").filter(f"aqi >= {threshold}")
    return explore.pollution_episodes(distinct_days(polluted_df))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each city's daily series before modeling: length, gaps, duplicates, missing values and missing weather."""
    air_df, weather_df, cities_df = (
        read_table(spark, data_dir, name)
        for name in ("daily_air", "daily_weather", "cities")
    )
    return quality.series_profile(air_df, weather_df, cities_df)


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six pollutants and AQI across all cities and days."""
    return correlations.correlation_matrix(air_days(spark, data_dir))


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature, precipitation and wind with each city's AQI at lags of zero, one and two days."""
    weather_df = distinct_days(read_table(spark, data_dir, "daily_weather"))
    return correlations.weather_effects(air_days(spark, data_dir), weather_df)


def aqi_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI autocorrelation over the rows that the forecaster takes as input."""
    return correlations.autocorrelation(air_days(spark, data_dir))


def city_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise AQI correlation between cities in the same province."""
    return synchrony.city_synchrony(*_read_days_and_cities(spark, data_dir))


def closest_cities(spark: SparkSession, data_dir: str, partners: int = 3) -> DataFrame:
    """Find each city's most correlated cities in the same province, which are its best proxies."""
    return synchrony.closest_cities(*_read_days_and_cities(spark, data_dir), partners)


def airshed_groups(
    spark: SparkSession, data_dir: str, min_r: float = 0.75
) -> DataFrame:
    """Group each province's cities that are linked, directly or transitively, by correlated AQI."""
    return synchrony.airshed_groups(*_read_days_and_cities(spark, data_dir), min_r)


def weather_adjusted_trend(
    spark: SparkSession, data_dir: str, penalty: float = 1.0, min_samples: int = 365
) -> DataFrame:
    """Estimate each city's annual AQI trend before and after adjusting for seasonality and weather."""
    air_df, weather_df = (
        read_table(spark, data_dir, name) for name in ("daily_air", "daily_weather")
    )
    return compute_adjusted_trends(air_df, weather_df, penalty, min_samples)
