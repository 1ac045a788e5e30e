"""Outlier detection for the station feed, and the impact of outliers on the daily AQI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from plumecast.columns import DAY_KEY, HOURLY_POLLUTANTS, READING_KEY
from plumecast.operators.rollup import compute_daily_aqi


def flag_outliers(
    readings: DataFrame,
    radius_hours: int = 3,
    spike_factor: float = 5.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Add ``<pollutant>_reason`` to current readings: ``negative``, ``spike``, or null for a valid value.

    A value's neighbours are the positive values of the same station and pollutant within ``radius_hours`` of it. It is
    a spike if it has at least ``min_neighbours`` and exceeds ``spike_factor`` times their median. Windows are
    partitioned by station and month, with overlap at the month boundaries, so no task holds a station's full history.
    """
    month_exprs = [
        f"trunc(date(timestampadd(HOUR, {offset}, ts)), 'month')"
        for offset in (-radius_hours, 0, radius_hours)
    ]
    exploded = readings.withColumn(
        "month", expr(f"explode(array_distinct(array({', '.join(month_exprs)})))")
    )
    interval = f"INTERVAL {radius_hours} HOURS"
    window_sql = f"PARTITION BY city, station_id, month ORDER BY ts RANGE BETWEEN {interval} PRECEDING AND {interval} FOLLOWING"
    window_columns, reason_columns = {}, {}
    for name in HOURLY_POLLUTANTS:
        window_columns[f"{name}_around"] = expr(
            f"sort_array(collect_list(if({name} > 0, {name}, NULL)) OVER ({window_sql}))"
        )
        # The array includes the current value. A spike sorts above the median, so it does not shift the median's index.
        neighbour_count = f"(size({name}_around) - 1)"
        median = f"(get({name}_around, int(({neighbour_count} - 1) DIV 2)) + get({name}_around, int({neighbour_count} DIV 2))) / 2"
        is_spike = f"{neighbour_count} >= {min_neighbours} AND {name} > {spike_factor!r}D * ({median})"
        reason_columns[f"{name}_reason"] = expr(
            f"CASE WHEN {name} < 0 THEN 'negative' WHEN {is_spike} THEN 'spike' END"
        )
    return (
        exploded.withColumns(window_columns)
        .filter(f"month = {month_exprs[1]}")
        .withColumns(reason_columns)
        .drop("month", *window_columns)
    )


def get_rejected_values(flagged: DataFrame) -> DataFrame:
    """Return one row per rejected value, with its ``pollutant`` and ``reason``."""
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_reason" for name in HOURLY_POLLUTANTS
    )
    unpivoted = flagged.selectExpr(
        *READING_KEY,
        f"stack({len(HOURLY_POLLUTANTS)}, {stack_args}) AS (pollutant, value, reason)",
    )
    return unpivoted.filter("reason IS NOT NULL")


def mask_rejected_values(flagged: DataFrame) -> DataFrame:
    """Replace rejected values with null."""
    masked_columns = [
        f"if({name}_reason IS NULL, {name}, NULL) AS {name}"
        for name in HOURLY_POLLUTANTS
    ]
    return flagged.selectExpr(*READING_KEY, "received_at", *masked_columns)


def summarize_screening_impact(flagged: DataFrame) -> DataFrame:
    """Count checked and rejected values per city and day, and compute the AQI before and after screening."""

    def sum_sql(template: str) -> str:
        return " + ".join(template.format(name) for name in HOURLY_POLLUTANTS)

    daily = flagged.groupBy("city", expr("date(ts) AS obs_date")).agg(
        expr(sum_sql("count({})")).alias("checked_values"),
        expr(sum_sql("count_if({}_reason = 'negative')")).alias("negatives"),
        expr(sum_sql("count_if({}_reason = 'spike')")).alias("spikes"),
    )
    for name, readings in (
        ("raw_aqi", flagged),
        ("screened_aqi", mask_rejected_values(flagged)),
    ):
        daily = daily.join(
            compute_daily_aqi(readings).select(*DAY_KEY, col("aqi").alias(name)),
            list(DAY_KEY),
        )
    return daily.withColumn(
        "screened_aqi", expr("if(negatives + spikes > 0, screened_aqi, raw_aqi)")
    )
