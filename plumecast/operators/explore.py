"""Rankings, trends and profiles of daily AQI. All functions expect deduplicated daily records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, trunc, unix_date, year

from plumecast.functions.aqi import BANDS, POLLUTED_AQI_THRESHOLD, aqi_band
from plumecast.functions.dates import day_span, season
from plumecast.operators.rollup import compute_sub_indices
from plumecast.operators.running import assign_range_slices, with_running_totals
from plumecast.operators.series import cumulative_window, join_city_attributes


def compute_city_means(daily_df: DataFrame) -> DataFrame:
    """Compute each city's day count and mean AQI."""
    return daily_df.groupBy("city").agg(
        expr("count(*) AS days"), expr("avg(aqi) AS mean_aqi")
    )


def rank_cities(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by ascending mean AQI, overall and within each province, breaking ties by name."""
    sort_keys = ("mean_aqi", "city")
    means_df = assign_range_slices(
        compute_city_means(daily_df).join(
            cities.select("city", "province"), "city", "left"
        ),
        sort_keys,
    )
    ranked_df = with_running_totals(means_df, sort_keys, {"overall_rank": lit(1)})
    ranked_df = with_running_totals(
        ranked_df, sort_keys, {"province_rank": lit(1)}, by=["province"]
    )
    province_rank = expr("if(province IS NULL, NULL, province_rank) AS province_rank")
    return ranked_df.select(
        "city", "province", "days", "mean_aqi", "overall_rank", province_rank
    )


def daily_envelope(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each province's daily AQI range, mean, and cleanest and worst city. Ties go to the lowest ordinal."""
    return (
        join_city_attributes(daily_df, cities, "province", "ordinal")
        .groupBy("province", "obs_date")
        .agg(
            expr("count(*) AS city_count"),
            expr("min(aqi) AS min_aqi"),
            expr("max(aqi) AS max_aqi"),
            expr("avg(aqi) AS mean_aqi"),
            expr("min_by(city, struct(aqi, ordinal)) AS cleanest_city"),
            expr("min_by(city, struct(-bigint(aqi), ordinal)) AS worst_city"),
        )
    )


def compute_featured_trends(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each featured city's daily AQI with the range and mean for its province."""
    envelope_df = daily_envelope(daily_df, cities).selectExpr(
        "province",
        "obs_date",
        "min_aqi AS province_min",
        "max_aqi AS province_max",
        "mean_aqi AS province_mean",
        "city_count AS province_cities",
    )
    featured_df = join_city_attributes(daily_df, cities.filter("featured"), "province")
    trends_df = featured_df.join(envelope_df, ["province", "obs_date"])
    return trends_df.select(
        "city", "obs_date", "province", "aqi", *envelope_df.columns[2:]
    )


def seasonal_profile(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate air quality by province, year and season. A year or season of 0 marks a subtotal over that dimension.

    Subtotals are rolled up from the sums and counts at the finest grain, so the daily rows are aggregated only once.
    """
    mean_columns = ("aqi", "pm25", "o3")
    partial_aggs = [
        expr(f"{func}({name}) AS {name}_{func}")
        for name in mean_columns
        for func in ("sum", "count")
    ]
    preaggregated_df = (
        join_city_attributes(daily_df, cities, "province")
        .groupBy(
            "province",
            year("obs_date").alias("obs_year"),
            season("obs_date").alias("season"),
        )
        .agg(expr("count(*) AS city_days"), expr("max(aqi) AS max_aqi"), *partial_aggs)
    )
    grouping_sets = [
        ("province", "obs_year", "season"),
        ("province", "obs_year"),
        ("province", "season"),
        ("province",),
    ]
    profile_df = preaggregated_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr("sum(city_days) AS city_days"),
        expr("max(max_aqi) AS max_aqi"),
        *[
            expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS mean_{name}")
            for name in mean_columns
        ],
    )
    filled_df = profile_df.fillna(0, ["obs_year", "season"])
    return filled_df.select(
        *grouping_sets[0], "city_days", "mean_aqi", "max_aqi", "mean_pm25", "mean_o3"
    )


def monthly_trend(daily_df: DataFrame) -> DataFrame:
    """Compute each city's monthly mean AQI, the mean for that month a year earlier, and the trailing 12-month mean."""
    monthly_df = daily_df.groupBy(
        "city", trunc("obs_date", "month").alias("month_start")
    ).agg(
        expr("count(*) AS days"),
        expr("avg(aqi) AS mean_aqi"),
        expr("sum(aqi) AS total"),
    )
    month_window = Window.partitionBy("city").orderBy("month_no")
    trailing_window = month_window.rangeBetween(-11, 0)
    return monthly_df.withColumn(
        "month_no", expr("year(month_start) * 12 + month(month_start)")
    ).select(
        "city",
        "month_start",
        "days",
        "mean_aqi",
        F.max("mean_aqi")
        .over(month_window.rangeBetween(-12, -12))
        .alias("prior_year_mean"),
        (
            F.sum("total").over(trailing_window) / F.sum("days").over(trailing_window)
        ).alias("trailing_year_mean"),
    )


def band_days(daily_df: DataFrame) -> DataFrame:
    """Count the days in each AQI band per city and year, and compute the share of unpolluted days."""
    banded_df = daily_df.withColumn("band", aqi_band(col("aqi")))
    return banded_df.groupBy("city", year("obs_date").alias("obs_year")).agg(
        expr("count(*) AS days"),
        *[expr(f"count_if(band = {band}) AS band_{band}") for band in BANDS],
        expr(f"count_if(aqi < {POLLUTED_AQI_THRESHOLD}) / count(*) AS good_share"),
    )


def pollution_episodes(polluted_days: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive polluted days, with their duration and peak AQI."""
    # Gaps and islands: date and row number both increase by one within a run, so their difference identifies it.
    run_id = unix_date("obs_date") - row_number().over(cumulative_window())
    runs = polluted_days.withColumn("run", run_id).groupBy("city", "run")
    return runs.agg(
        expr("min(obs_date) AS start_date"),
        expr("max(obs_date) AS end_date"),
        day_span("min(obs_date)", "max(obs_date)").alias("days"),
        expr("max(aqi) AS peak_aqi"),
        expr("min_by(obs_date, struct(-aqi, obs_date)) AS peak_date"),
        expr("avg(aqi) AS mean_aqi"),
    ).drop("run")


def dominant_pollutants(daily_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute how often each pollutant is dominant, and its mean sub-index on those days, by province and season."""
    counts_df = (
        join_city_attributes(compute_sub_indices(daily_df), cities, "province")
        .groupBy("province", season("obs_date").alias("season"), "dominant")
        .agg(
            expr("count(top_index) AS city_days"), expr("avg(top_index) AS mean_index")
        )
        .filter("city_days > 0")
    )
    share = col("city_days") / F.sum("city_days").over(
        Window.partitionBy("province", "season")
    )
    return counts_df.select(
        "province",
        "season",
        "dominant",
        "city_days",
        share.alias("share"),
        "mean_index",
    )
