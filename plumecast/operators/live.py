"""Transformations for the live provider feed: location resolution, snapshots, alerts and feed health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag

from plumecast.columns import OBSERVATION_COLUMNS, POLLUTANTS
from plumecast.functions.aqi import POLLUTED_AQI_THRESHOLD, composite_aqi
from plumecast.functions.dates import hour_start
from plumecast.operators.rollup import compute_daily_aqi
from plumecast.operators.versions import FETCH_ORDER, get_latest_records

PUBLICATION_ORDER = ("pub_time", *FETCH_ORDER)
ALERT_GAP_HOURS = 3


def resolve_city_locations(cities: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``location_id`` and ``match_count`` from each city's latest accepted lookup, or null and 0 if it has none."""
    latest_lookups = get_latest_records(lookups, ["short_name"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    return cities.join(latest_lookups, "short_name", "left").fillna(0, ["match_count"])


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return each location's latest observation by publication time. A stale response fetched later does not replace it."""
    return get_latest_records(observations, ["location_id"], PUBLICATION_ORDER)


def build_snapshot(
    city_locations: DataFrame, latest_observations: DataFrame
) -> DataFrame:
    """Return the latest observation for every city that has one."""
    return city_locations.join(latest_observations, "location_id").select(
        "city", "location_id", *OBSERVATION_COLUMNS
    )


def dropped_cities(
    city_locations: DataFrame, observed_locations: DataFrame
) -> DataFrame:
    """Return the cities missing from a snapshot, with the ``step`` that failed: ``location`` or ``observation``."""
    # Cities without a location all share a null join key, so exclude them from the join to avoid skew.
    unobserved_df = city_locations.filter("location_id IS NOT NULL").join(
        observed_locations, "location_id", "left_anti"
    )
    missing_df = unobserved_df.unionByName(city_locations.filter("location_id IS NULL"))
    return missing_df.selectExpr(
        "city",
        "location_id",
        "if(location_id IS NULL, 'location', 'observation') AS step",
    )


def publications(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by location and ``pub_time``, keeping the latest revision and dropping undated rows."""
    return get_latest_records(
        observations.filter("pub_time IS NOT NULL"),
        ["location_id", "pub_time"],
        FETCH_ORDER,
    )


def provisional_days(observations: DataFrame, city_locations: DataFrame) -> DataFrame:
    """Compute each city's daily means, AQI and ``readings`` count from the observations at its location."""
    deduplicated_df = publications(
        observations.select("location_id", *PUBLICATION_ORDER, *POLLUTANTS)
    )
    readings_df = deduplicated_df.selectExpr(
        "location_id AS city",
        "pub_time AS ts",
        *POLLUTANTS[:-1],
        "rint(co * 1000) AS co_ug",
    )
    daily_df = compute_daily_aqi(readings_df)
    mapping_df = city_locations.select("city", "location_id")
    return mapping_df.join(
        daily_df.withColumnRenamed("city", "location_id"), "location_id"
    ).select(daily_df.columns)


def compare_provider_aqi(observations: DataFrame) -> DataFrame:
    """Compare the provider's AQI with the AQI computed from the same concentrations, per location."""
    deduplicated_df = publications(
        observations.select("location_id", *PUBLICATION_ORDER, "aqi", *POLLUTANTS)
    )
    diff_df = deduplicated_df.withColumn(
        "difference", col("aqi").cast("bigint") - composite_aqi()
    )
    return diff_df.groupBy("location_id").agg(
        expr("count(*) AS observations"),
        expr("count(difference) AS compared"),
        expr("count_if(difference = 0) AS agreeing"),
        expr("avg(difference) AS mean_difference"),
        expr("try_cast(max(abs(difference)) AS int) AS max_abs_difference"),
    )


def last_of_each_hour(observations: DataFrame) -> DataFrame:
    """Return the latest published observation for each location and clock hour."""
    bucketed_df = observations.filter("pub_time IS NOT NULL").withColumn(
        "hour_start", hour_start("pub_time")
    )
    return get_latest_records(
        bucketed_df, ["location_id", "hour_start"], PUBLICATION_ORDER
    ).drop("hour_start")


def compute_hourly_envelope(
    hourly_df: DataFrame, city_locations: DataFrame
) -> DataFrame:
    """Compute each province's hourly range and mean of the provider's AQI. Expects one row per location and hour."""
    city_counts_df = city_locations.groupBy("location_id", "province").agg(
        expr("count(*) AS cities")
    )
    joined_df = hourly_df.filter("aqi IS NOT NULL").join(city_counts_df, "location_id")
    return joined_df.groupBy(
        "province", hour_start("pub_time").alias("hour_start")
    ).agg(
        expr("sum(cities) AS city_count"),
        expr("min(aqi) AS min_aqi"),
        expr("max(aqi) AS max_aqi"),
        expr("sum(aqi * cities) / sum(cities) AS mean_aqi"),
    )


def merge_alert_spans(
    spans: DataFrame, gap_hours: int = ALERT_GAP_HOURS, within: Sequence[str] = ()
) -> DataFrame:
    """Merge each location's non-overlapping alert spans that are at most ``gap_hours`` apart."""
    window = Window.partitionBy("location_id", *within).orderBy("started_at")
    merge_cutoff = lag(expr(f"timestampadd(HOUR, {gap_hours}, ended_at)")).over(window)
    sessionized_df = spans.withColumn(
        "opens", col("started_at") > merge_cutoff
    ).withColumn("no", count_if("opens").over(window))
    merged_df = sessionized_df.groupBy("location_id", *within, "no").agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(observations) AS observations"),
        expr("max(peak_aqi) AS peak_aqi"),
    )
    return merged_df.drop(*within, "no")


def build_daily_alerts(
    publications_df: DataFrame,
    threshold: int = POLLUTED_AQI_THRESHOLD,
    gap_hours: int = ALERT_GAP_HOURS,
) -> DataFrame:
    """Build alert spans split at midnight, at most a few per location and day. ``merge_alert_spans`` merges across days."""
    exceedances_df = publications_df.filter(f"aqi >= {threshold}").selectExpr(
        "location_id",
        "date(pub_time) AS day",
        "pub_time AS started_at",
        "pub_time AS ended_at",
        "1L AS observations",
        "aqi AS peak_aqi",
    )
    return merge_alert_spans(exceedances_df, gap_hours, within=["day"])


def compute_feed_health(polls: DataFrame, stale_after_hours: int = 2) -> DataFrame:
    """Count already deduplicated polls by clock hour and outcome. ``stale`` polls returned an outdated publication."""
    return polls.groupBy(hour_start("fetched_at").alias("hour_start")).agg(
        expr("count(*) AS responses"),
        expr("count(DISTINCT location_id) AS locations"),
        expr("count_if(verdict = 'ok') AS accepted"),
        expr("count_if(verdict = 'http') AS http_failures"),
        expr("count_if(verdict NOT IN ('ok', 'http')) AS bad_bodies"),
        expr(
            f"count_if(timestampadd(HOUR, {stale_after_hours}, pub_time) < fetched_at) AS stale"
        ),
    )
