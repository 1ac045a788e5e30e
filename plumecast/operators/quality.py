"""Data quality checks for the completeness and validity of the forecast inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, expr, lag, lit, nvl

from plumecast.columns import DAY_KEY, HOURLY_POLLUTANTS, POLLUTANTS
from plumecast.functions.dates import day_span
from plumecast.functions.names import canonical_city_name
from plumecast.operators.series import (
    cumulative_window,
    filter_by_period,
    full_series_window,
)
from plumecast.operators.versions import current_readings
from plumecast.periods import Period


def find_missing_date_ranges(
    df: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Return the contiguous date ranges in ``period`` with no rows for each city in ``cities``, with its attributes."""
    observed_dates = filter_by_period(df, period).select(*DAY_KEY)
    # A sentinel row on the day after the period exposes trailing gaps, including those of cities with no rows at all.
    sentinels = cities.selectExpr(
        "city", f"date_add(DATE '{period.end}', 1) AS obs_date"
    )
    expected_date = nvl(
        date_add(lag("obs_date").over(cumulative_window()), 1), lit(period.start)
    )
    dates = observed_dates.unionByName(sentinels).distinct()
    gaps = dates.select(
        "city",
        expected_date.alias("start_date"),
        date_sub("obs_date", 1).alias("end_date"),
    )
    return (
        gaps.withColumn("days", day_span("start_date", "end_date"))
        .filter("days > 0")
        .join(cities, "city")
    )


def series_profile(
    air_quality: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Profile each city's raw daily series: length, gaps, duplicates, missing values and missing weather data."""
    is_complete = " AND ".join(f"abs({name}) < double('inf')" for name in POLLUTANTS)
    daily = air_quality.groupBy(*DAY_KEY).agg(
        expr("count(*) AS copies"), expr(f"every(({is_complete}) IS TRUE) AS complete")
    )
    weather_days = (
        weather.select(*DAY_KEY).distinct().withColumn("has_weather", lit(True))
    )
    gap_days = datediff("obs_date", lag("obs_date").over(cumulative_window())) - 1
    profile = (
        daily.join(weather_days, list(DAY_KEY), "left")
        .withColumn("gap", gap_days)
        .groupBy("city")
        .agg(
            expr("count(*) AS days"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
            day_span("min(obs_date)", "max(obs_date)").alias("span_days"),
            expr("max(gap) AS longest_gap"),
            expr("count_if(NOT complete) AS incomplete_days"),
            expr("count_if(has_weather IS NULL) AS days_without_weather"),
        )
    )
    listed_cities = cities.selectExpr("city", "true AS listed")
    return listed_cities.join(profile, "city", "full").fillna(0).fillna(False)


def station_health(feed: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Compute completeness, timeliness and validity metrics for each station's current readings.

    Reporting gaps are measured within each day and then across days, so no task sorts a station's full history.
    """
    station_key = ("station_id", "city")
    conditions = {
        "readings": "true",
        "corrected": "first_received_at < received_at",
        "late": f"first_received_at > timestampadd(HOUR, {late_after_hours}, ts)",
        "with_nulls": " OR ".join(f"{name} IS NULL" for name in HOURLY_POLLUTANTS),
        "with_negatives": " OR ".join(f"{name} < 0" for name in HOURLY_POLLUTANTS),
    }
    daily_stats = (
        current_readings(feed, expr("min(received_at) AS first_received_at"))
        .withColumn("day", expr("date(ts)"))
        .withColumn(
            "previous",
            lag("ts").over(Window.partitionBy(*station_key, "day").orderBy("ts")),
        )
        .groupBy(*station_key, "day")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ],
            expr("min(ts) AS opened"),
            expr("max(ts) AS closed"),
            expr("max(timestampdiff(HOUR, previous, ts)) AS silence"),
        )
    )
    return (
        daily_stats.withColumn(
            "previous",
            lag("closed").over(Window.partitionBy(*station_key).orderBy("day")),
        )
        .groupBy("city", "station_id")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in conditions],
            expr(
                "max(greatest(silence, timestampdiff(HOUR, previous, opened))) AS longest_silence"
            ),
        )
    )


def reconcile_aqi(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize the differences between the computed and stored AQI for each city that has readings."""
    joined = computed.selectExpr(*DAY_KEY, "aqi AS computed").join(
        stored.selectExpr(*DAY_KEY, "aqi AS stored"), list(DAY_KEY), "full"
    )
    measured_date = expr("if(computed IS NULL, NULL, obs_date)")
    city_window = full_series_window()
    in_measured_range = col("obs_date").between(
        F.min(measured_date).over(city_window), F.max(measured_date).over(city_window)
    )
    compared = joined.withColumns(
        {"kept": in_measured_range, "difference": expr("bigint(computed) - stored")}
    )
    return (
        compared.filter("kept")
        .groupBy("city")
        .agg(
            expr("count(difference) AS matched_days"),
            expr("count_if(stored IS NULL) AS unstored_days"),
            expr("count_if(computed IS NULL) AS unmeasured_days"),
            expr("avg(difference) AS mean_difference"),
            expr("avg(abs(difference)) AS mean_abs_difference"),
            expr(
                "min_by(obs_date, if(difference IS NULL, NULL, struct(-abs(difference), obs_date))) AS worst_date"
            ),
        )
    )


def check_city_names(cities: DataFrame) -> DataFrame:
    """Check each city's name against the canonical form of its short name, and count others with that short name."""
    duplicate_counts = cities.groupBy("short_name").agg(
        expr("count(*) - 1 AS namesakes")
    )
    with_expected = cities.join(duplicate_counts, "short_name").withColumn(
        "expected_name", canonical_city_name(col("short_name"))
    )
    return with_expected.selectExpr(
        "city",
        "short_name",
        "expected_name",
        "city = expected_name AS is_regular",
        "namesakes",
    )
