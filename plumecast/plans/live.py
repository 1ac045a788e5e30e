"""Batch jobs that process the live provider's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators import live
from plumecast.plans.ingest import read_validated_responses, screened
from plumecast.session import checkpoint_reliably, resolve_output_dir, run_concurrently
from plumecast.sources.exports import write_csv_table
from plumecast.sources.responses import extract_locations, extract_observations
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table


def load_city_locations(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Resolve and checkpoint each listed city's location ID, quarantining rejected lookups."""
    with screened(spark, data_dir, "location", output_dir) as lookups:
        city_locations = live.resolve_city_locations(
            read_table(spark, data_dir, "cities"), extract_locations(lookups)
        )
        return checkpoint_reliably(
            city_locations.select("city", "province", "location_id")
        )


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the live provider's location ID for each listed city from its latest accepted lookup."""
    lookups = extract_locations(read_validated_responses(spark, data_dir, "location"))
    city_locations = live.resolve_city_locations(
        read_table(spark, data_dir, "cities"), lookups
    )
    return city_locations.select("city", "location_id", "match_count")


def decode_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted live response into one typed observation in local time."""
    return extract_observations(
        read_validated_responses(spark, data_dir, "live")
    ).distinct()


def live_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each city's latest observation as CSV, and report the cities that have none.

    If no city has an observation, the existing snapshot is kept.
    """
    output_root = resolve_output_dir(spark, output_dir)

    def load_latest_observations() -> DataFrame:
        with screened(spark, data_dir, "live", output_root) as responses:
            return checkpoint_reliably(
                live.get_latest_observations(extract_observations(responses))
            )

    city_locations, observations = run_concurrently(
        spark,
        lambda: load_city_locations(spark, data_dir, output_root),
        load_latest_observations,
    )
    snapshot = live.build_snapshot(city_locations, observations)
    path = f"{output_root}/live_snapshot"

    def publish_snapshot() -> Store:
        existing_store = Store(spark, path)
        return (
            existing_store
            if existing_store.exists and snapshot.isEmpty()
            else write_csv_table(snapshot, path)
        )

    dropped_cities = live.dropped_cities(city_locations, observations)
    store, _ = run_concurrently(
        spark,
        publish_snapshot,
        lambda: write_csv_table(dropped_cities, f"{output_root}/dropped_cities"),
    )
    return store.read()


def live_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's AQI with the AQI computed from the same concentrations, per location."""
    return live.compare_provider_aqi(
        extract_observations(read_validated_responses(spark, data_dir, "live"))
    )
