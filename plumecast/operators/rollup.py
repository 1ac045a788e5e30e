"""Aggregation of hourly concentrations into means and the air quality index (AQI)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, expr, greatest

from plumecast.columns import (
    AIR_QUALITY_COLUMNS,
    DAY_KEY,
    HOURLY_POLLUTANTS,
    POLLUTANTS,
)
from plumecast.functions.aqi import (
    DECIMALS,
    DEFAULT_CONCENTRATIONS,
    CONCENTRATION_BREAKPOINTS,
    composite_aqi,
    convert_units,
    round_half_even,
    sub_index,
)
from plumecast.functions.dates import hour_start


def _convert_to_aqi_units(means: DataFrame) -> DataFrame:
    """Convert CO to AQI units. Apply after averaging: raw readings sum exactly in any order, converted ones do not."""
    return means.withColumn("co_ug", convert_units(col("co_ug"))).withColumnRenamed(
        "co_ug", "co"
    )


def compute_daily_means(hourly: DataFrame) -> DataFrame:
    """Compute unrounded means and a ``readings`` count per city and day. Means ignore null and non-finite values."""
    means = [
        expr(f"avg({name}) FILTER (WHERE abs({name}) < double('inf')) AS {name}")
        for name in HOURLY_POLLUTANTS
    ]
    daily = hourly.groupBy("city", expr("date(ts) AS obs_date")).agg(
        *means, expr("count(*) AS readings")
    )
    return _convert_to_aqi_units(daily)


def impute_defaults(
    daily: DataFrame, defaults: Mapping[str, float] = DEFAULT_CONCENTRATIONS
) -> DataFrame:
    """Fill missing means with each pollutant's default concentration."""
    return daily.fillna(dict(defaults))


def round_daily_means(daily: DataFrame) -> DataFrame:
    """Round the means to their storage precision."""
    return daily.withColumns(
        {name: round_half_even(name, decimals) for name, decimals in DECIMALS.items()}
    )


def compute_daily_aqi(hourly: DataFrame, store_imputed: bool = False) -> DataFrame:
    """Build the daily table of rounded means, AQI and ``readings`` count.

    The AQI is computed from the unrounded means, with defaults imputed for missing values. The imputed values appear
    in the pollutant columns only if ``store_imputed`` is set.
    """
    daily = round_daily_means(
        compute_daily_means(hourly).withColumn("aqi", composite_aqi())
    )
    return (impute_defaults(daily) if store_imputed else daily).select(
        *DAY_KEY, *AIR_QUALITY_COLUMNS, "readings"
    )


def compute_rolling_aqi(
    readings: DataFrame, window_hours: int = 24, slide_hours: int = 6
) -> DataFrame:
    """Compute each city's AQI over sliding windows of ``window_hours``, ending every ``slide_hours`` from midnight.

    Readings are pre-aggregated into blocks, so only the blocks are replicated across overlapping windows.
    """
    if window_hours % slide_hours or 24 % slide_hours:
        raise ValueError(f"{slide_hours} hours must divide both the window and the day")
    partial_aggs = [
        expr(f"{agg_func}({name}) AS {name}_{agg_func}")
        for name in HOURLY_POLLUTANTS
        for agg_func in ("sum", "count")
    ]
    blocks = readings.groupBy("city", hour_start("ts", slide_hours).alias("block")).agg(
        *partial_aggs, expr("count(*) AS n")
    )
    exploded = blocks.withColumn(
        "ahead",
        expr(f"explode(sequence({slide_hours}, {window_hours}, {slide_hours}))"),
    )
    means = [
        expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
        for name in HOURLY_POLLUTANTS
    ]
    windows = exploded.groupBy(
        "city", expr("timestampadd(HOUR, ahead, block) AS window_end")
    )
    return _convert_to_aqi_units(
        windows.agg(expr("sum(n) AS readings"), *means)
    ).select(
        "city",
        "window_end",
        "readings",
        col("pm25").alias("pm25_mean"),
        composite_aqi().alias("aqi"),
    )


def is_on_time(cutoff_hour: int = 6) -> Column:
    """Return whether a reading was received before its cutoff, ``cutoff_hour`` on the following day."""
    return expr(
        f"received_at < timestampadd(HOUR, {24 + cutoff_hour}, date(ts)::timestamp_ntz)"
    )


def last_closed_day(cutoff_hour: int = 6) -> Column:
    """Return an aggregate for the latest day whose cutoff has been reached as of the maximum ``received_at``."""
    return expr(f"date(timestampadd(HOUR, -{24 + cutoff_hour}, max(received_at)))")


def finalize_daily_aqi(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Compute each day's AQI from its current on-time readings, and count its late-arriving rows."""
    daily_aqi = compute_daily_aqi(on_time).select(*DAY_KEY, "aqi", "readings")
    late_counts = late.groupBy("city", expr("date(ts) AS obs_date")).agg(
        expr("count(*) AS late_rows")
    )
    return daily_aqi.join(late_counts, list(DAY_KEY), "full").fillna(
        0, ["readings", "late_rows"]
    )


def compute_sub_indices(daily: DataFrame) -> DataFrame:
    """Compute each day's six sub-indices, their maximum as ``top_index`` and the dominant pollutant (first on ties)."""
    index_columns = [f"{name}_index" for name in POLLUTANTS]
    sub_indices = daily.select(
        *DAY_KEY,
        *[
            sub_index(name, CONCENTRATION_BREAKPOINTS[name]).alias(f"{name}_index")
            for name in POLLUTANTS
        ],
    )
    when_clauses = " ".join(f"WHEN {name}_index THEN '{name}'" for name in POLLUTANTS)
    with_top_index = sub_indices.withColumn("top_index", greatest(*index_columns))
    return with_top_index.withColumn(
        "dominant", expr(f"CASE top_index {when_clauses} END")
    )


def compute_ozone_peaks(
    readings: DataFrame, window_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute each day's maximum rolling ozone mean over ``window_hours`` clock hours, along with the daily mean.

    Windows do not cross midnight and require at least ``min_hours`` hours with data. Ties go to the earliest window.
    """
    ozone = readings.filter("o3 IS NOT NULL").selectExpr(
        "city", "date(ts) AS obs_date", "hour(ts) AS hour", "o3"
    )
    hourly = ozone.groupBy(*DAY_KEY, "hour").agg(
        expr("sum(o3) AS total"), expr("count(*) AS readings")
    )
    # Repartition by day before pivoting. Otherwise every task would hold a wide partial aggregate for most days.
    pivoted = (
        hourly.repartition(*DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(
            expr("sum(total) / sum(readings) AS o3_mean"),
            *[
                expr(f"nvl(max(total) FILTER (WHERE hour = {hour}), 0) AS sum_{hour}")
                for hour in range(24)
            ],
            *[
                expr(
                    f"nvl(max(readings) FILTER (WHERE hour = {hour}), 0) AS count_{hour}"
                )
                for hour in range(24)
            ],
        )
    )

    def window_mean_sql(start: int) -> str:
        def sum_sql(template: str) -> str:
            return " + ".join(
                template.format(hour) for hour in range(start, start + window_hours)
            )

        return f"if({sum_sql('sign(count_{})')} >= {min_hours}, ({sum_sql('sum_{}')}) / ({sum_sql('count_{}')}), NULL)"

    window_means = ", ".join(
        window_mean_sql(start) for start in range(24 - window_hours + 1)
    )
    peaks = pivoted.withColumn("means", expr(f"array({window_means})")).withColumn(
        "o3_peak", array_max("means")
    )
    return peaks.select(
        *DAY_KEY,
        "o3_mean",
        "o3_peak",
        expr("int(array_position(means, o3_peak)) - 1 AS peak_start"),
        sub_index("o3_mean", CONCENTRATION_BREAKPOINTS["o3"]).alias("mean_index"),
        sub_index("o3_peak", CONCENTRATION_BREAKPOINTS["o3"]).alias("peak_index"),
    )
