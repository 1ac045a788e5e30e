"""Batch jobs over the hourly station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.columns import READING_KEY
from plumecast.operators import quality, rollup, screening, sketches, versions
from plumecast.operators.series import filter_by_period
from plumecast.periods import Period
from plumecast.plans.inputs import air_days
from plumecast.session import materialize_table, resolve_output_dir, run_concurrently
from plumecast.sources.exports import write_table
from plumecast.sources.layouts import daily_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table, size_tasks_for_tables


def _read_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.current_readings(read_table(spark, data_dir, "hourly_readings"))


def merge_readings(batch_df: DataFrame, output_dir: str) -> Store:
    """Merge a batch of the feed into the compacted table, rewriting only the affected daily partitions.

    Every distinct version is kept in a second table, because a batch may redeliver one that was counted long ago.
    """
    spark = batch_df.sparkSession
    version_store = Store(spark, f"{output_dir}/reading_versions", daily_layout("ts"))
    compacted_store = Store(
        spark, f"{output_dir}/compacted_readings", daily_layout("ts"), order=READING_KEY
    )
    affected_partitions = version_store.merge(
        batch_df, READING_KEY, versions.distinct_versions
    )
    compacted_store.replace_parts(
        versions.compact_readings(
            version_store.read(version_store.within(affected_partitions))
        )
    )
    return compacted_store


def compact_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    received: Period | None = None,
) -> DataFrame:
    """Deduplicate the feed to the current version of each reading and store it partitioned by day.

    If the table exists, the feed is merged into it. ``received`` limits the batch to rows received in that period.
    """
    feed_df = read_table(spark, data_dir, "hourly_readings")
    batch_df = (
        filter_by_period(feed_df, received, "date(received_at)")
        if received
        else feed_df
    )
    return merge_readings(batch_df, resolve_output_dir(spark, output_dir)).read()


def rollup_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current station readings into daily means and an air quality index (AQI) per city."""
    return rollup.compute_daily_aqi(_read_current_readings(spark, data_dir))


def screen_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine negative values and isolated spikes in the feed, and report their impact on the daily AQI.

    A later reading can change whether adjacent readings are outliers, so every run overwrites both output tables.
    """
    output_root = resolve_output_dir(spark, output_dir)
    flagged_df = materialize_table(
        screening.flag_outliers(_read_current_readings(spark, data_dir))
    )
    run_concurrently(
        spark,
        lambda: write_table(
            screening.mask_rejected_values(flagged_df),
            f"{output_root}/screened_readings",
        ),
        lambda: write_table(
            screening.get_rejected_values(flagged_df),
            f"{output_root}/quarantine/hourly_readings",
        ),
    )
    return screening.summarize_screening_impact(flagged_df)


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness, timeliness and plausibility of each station's readings."""
    return quality.station_health(read_table(spark, data_dir, "hourly_readings"))


def reconcile_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AQI computed from station readings with the stored AQI for each city."""
    return quality.reconcile_aqi(
        rollup_daily_aqi(spark, data_dir), air_days(spark, data_dir)
    )


def ozone_peak_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum eight-hour ozone mean, for which the AQI scale is defined, alongside the daily mean."""
    with size_tasks_for_tables(spark, data_dir, "hourly_readings"):
        return materialize_table(
            rollup.compute_ozone_peaks(_read_current_readings(spark, data_dir))
        )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of each pollutant's hourly readings in each city."""
    return sketches.pollutant_quantiles(_read_current_readings(spark, data_dir))


def approx_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each province's weekly monitoring coverage, without compacting the feed first."""
    feed_df = read_table(spark, data_dir, "hourly_readings")
    cities_df = read_table(spark, data_dir, "cities")
    return sketches.station_coverage(feed_df, cities_df)
