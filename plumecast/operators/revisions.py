"""Revision metrics comparing the air quality provider's first and latest responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from plumecast.columns import DAY_KEY, HOURLY_POLLUTANTS
from plumecast.functions.aqi import aqi_band, composite_aqi, convert_units

_VERSION_AGGREGATES = {"first": "min_by", "newest": "max_by"}


def compute_daily_revisions(ranked_fetches: DataFrame) -> DataFrame:
    """Compute the AQI per city and day from both the first and the latest fetch of each hour.

    Of the day's ``hours``, ``refetched_hours`` appear in multiple responses, and ``revised_hours`` differ in at least
    one pollutant between the first and latest fetch, using null-safe equality. ``band_shift`` is the latest AQI band
    minus the first. Both versions are computed in a single hash aggregate to avoid a sort.
    """
    version_columns = {
        f"{version}_{name}": expr(f"{agg_func}({name}, fetch_rank)")
        for version, agg_func in _VERSION_AGGREGATES.items()
        for name in HOURLY_POLLUTANTS
    }
    fetch_count = expr("count(*) AS fetches")
    hourly = ranked_fetches.groupBy("city", "ts").agg(
        fetch_count, *[column.alias(name) for name, column in version_columns.items()]
    )
    is_unchanged = " AND ".join(
        f"first_{name} <=> newest_{name}" for name in HOURLY_POLLUTANTS
    )
    daily = hourly.groupBy("city", expr("date(ts) AS obs_date")).agg(
        expr("count(*) AS hours"),
        expr("count_if(fetches > 1) AS refetched_hours"),
        expr(f"count_if(NOT ({is_unchanged})) AS revised_hours"),
        *[
            expr(f"avg({name}) FILTER (WHERE abs({name}) < double('inf')) AS {name}")
            for name in version_columns
        ],
    )
    for version in _VERSION_AGGREGATES:
        means = daily.withColumns(
            {name: col(f"{version}_{name}") for name in HOURLY_POLLUTANTS}
        )
        daily = means.withColumn("co", convert_units(col("co_ug"))).withColumn(
            f"{version}_aqi", composite_aqi()
        )
    band_shift = (aqi_band(col("newest_aqi")) - aqi_band(col("first_aqi"))).alias(
        "band_shift"
    )
    return daily.select(
        *DAY_KEY,
        "hours",
        "refetched_hours",
        "revised_hours",
        "first_aqi",
        "newest_aqi",
        band_shift,
    )
