"""Build the panel dataset: one row per city and day, with air quality measurements and forward-filled weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    last,
    lit,
    nvl,
    xxhash64,
)

from plumecast.columns import (
    AIR_QUALITY_COLUMNS,
    DAY_KEY,
    MEASUREMENT_COLUMNS,
    WEATHER_COLUMNS,
)
from plumecast.operators.series import (
    MAX_BROADCAST_CITIES,
    repartition_by_city,
    distinct_days,
    deduplicate_by_city,
    cumulative_window,
    newest_rows,
    filter_by_cities,
    nullify_non_finite,
)
from plumecast.session import materialize_table

# Latest input rows to fetch per requested panel row: one for air quality, one for weather and one as a buffer.
_ROWS_PER_DAY = 3


def join_weather(
    air_df: DataFrame, weather_df: DataFrame, cities: DataFrame | None = None
) -> DataFrame:
    """Left-join deduplicated air quality rows with weather on city and date, optionally restricted to ``cities``.

    The join reuses the deduplication shuffles. If ``cities`` is small enough to broadcast, rows are filtered first.
    """
    input_dfs = [
        air_df.select(*DAY_KEY, *AIR_QUALITY_COLUMNS),
        weather_df.select(*DAY_KEY, *WEATHER_COLUMNS),
    ]
    if cities is None:
        daily_air_df, daily_weather_df = map(distinct_days, input_dfs)
    elif cities.count() <= MAX_BROADCAST_CITIES:
        daily_air_df, daily_weather_df = (
            distinct_days(filter_by_cities(df, broadcast(cities))) for df in input_dfs
        )
    else:
        daily_air_df, daily_weather_df = (
            filter_by_cities(distinct_days(df), cities) for df in input_dfs
        )
    return daily_air_df.join(daily_weather_df, list(DAY_KEY), "left")


def join_weather_by_city(air_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Like ``join_weather`` for full tables, using a single shuffle that also partitions the result by city."""
    union_df = air_df.select(*DAY_KEY, *AIR_QUALITY_COLUMNS).withColumn(
        "is_air", lit(True)
    )
    union_df = union_df.unionByName(
        weather_df.select(*DAY_KEY, *WEATHER_COLUMNS).dropna(subset=DAY_KEY),
        allowMissingColumns=True,
    )
    daily_df = (
        deduplicate_by_city(union_df)
        .groupBy(*DAY_KEY)
        .agg(*[F.max(name).alias(name) for name in (*MEASUREMENT_COLUMNS, "is_air")])
    )
    return nullify_non_finite(daily_df.filter("is_air").drop("is_air"))


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    default: float = 0.0,
    key: str = "city",
    time: str = "obs_date",
) -> DataFrame:
    """Replace nulls with the last non-null value in the series, regardless of age, or ``default`` if there is none."""
    window = cumulative_window(key, time).rowsBetween(Window.unboundedPreceding, 0)
    fallback = lit(default)
    return df.withColumns(
        {
            name: nvl(last(name, ignorenulls=True).over(window), fallback)
            for name in columns
        }
    )


def fill_weather(daily_df: DataFrame) -> DataFrame:
    """Forward-fill missing weather in the joined daily rows and flag the affected rows with ``weather_filled``."""
    has_missing_weather = expr(
        " OR ".join(f"{name} IS NULL" for name in WEATHER_COLUMNS)
    )
    return forward_fill(
        daily_df.withColumn("weather_filled", has_missing_weather), WEATHER_COLUMNS
    )


def build_panel(
    air_df: DataFrame, weather_df: DataFrame, cities: DataFrame | None = None
) -> DataFrame:
    """Build the panel for all cities, or only those in ``cities``. Missing dates are not added."""
    return forward_fill(
        repartition_by_city(join_weather(air_df, weather_df, cities)), WEATHER_COLUMNS
    )


def build_full_panel(air_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Build the same rows as ``build_panel``, shuffling once instead of twice, for jobs that read every column."""
    return forward_fill(
        repartition_by_city(join_weather_by_city(air_df, weather_df)), WEATHER_COLUMNS
    )


def get_panel_tails(
    air_df: DataFrame, weather_df: DataFrame, num_rows: int
) -> DataFrame:
    """Return the latest ``num_rows`` panel rows for each city without shuffling its full history.

    Each task shuffles only its latest few rows per city, which is enough for most cities. Cities that need weather
    forward-filled from older rows, or that have many duplicates, fall back to a full join.
    """
    fast_path_df = materialize_table(get_candidate_tails(air_df, weather_df, num_rows))
    fallback_df = join_weather(
        air_df,
        weather_df,
        materialize_table(fast_path_df.filter("NOT is_settled").select("city")),
    )
    # Among rows with the same null pattern, only the latest one before the tail can be forward-filled into it.
    candidates_df = newest_rows(
        fallback_df, num_rows + 1, within=[isnull(name) for name in WEATHER_COLUMNS]
    )
    union_df = (
        fast_path_df.filter("is_settled").drop("is_settled").unionByName(candidates_df)
    )
    return newest_rows(
        forward_fill(repartition_by_city(union_df), WEATHER_COLUMNS), num_rows
    )


def get_candidate_tails(
    air_df: DataFrame, weather_df: DataFrame, num_rows: int
) -> DataFrame:
    """Join each city's latest input rows by day, with ``is_settled`` indicating whether they suffice to build its tail.

    They suffice if they are the city's entire history, or contain ``num_rows`` days and all the weather needed to
    forward-fill those days. Any other city yields a single row with ``is_settled`` set to false.
    """
    limit = _ROWS_PER_DAY * num_rows
    union_df = air_df.select(*DAY_KEY, *AIR_QUALITY_COLUMNS).withColumn(
        "is_air", lit(True)
    )
    union_df = union_df.unionByName(
        weather_df.select(*DAY_KEY, *WEATHER_COLUMNS), allowMissingColumns=True
    )
    merge_aggs = [F.max(name).alias(name) for name in (*MEASUREMENT_COLUMNS, "is_air")]
    # Sorting by a hash of the city name is much faster than sorting by the string itself.
    latest_df = repartition_by_city(
        newest_rows(union_df, limit, within=[xxhash64("city")])
    )
    daily_df = (
        nullify_non_finite(latest_df)
        .groupBy(*DAY_KEY)
        .agg(*merge_aggs, count("*").alias("copies"))
    )
    city_window = Window.partitionBy("city")
    is_truncated = F.sum("copies").over(city_window) == limit
    is_oldest = col("obs_date") == F.min("obs_date").over(city_window)
    flagged_df = daily_df.withColumns({"is_cut": is_truncated, "is_oldest": is_oldest})
    # The row limit may have dropped some of the oldest date's rows, leaving that day incomplete.
    flagged_df = flagged_df.withColumn(
        "is_day", expr("is_air IS TRUE AND NOT (is_cut AND is_oldest)")
    )
    ranked_df = flagged_df.withColumn(
        "age", count_if("is_day").over(city_window.orderBy(desc("obs_date")))
    )
    fill_conditions = [
        f"any(is_day AND age >= {num_rows} AND {name} IS NOT NULL) OVER (PARTITION BY city)"
        for name in WEATHER_COLUMNS
    ]
    checked_df = ranked_df.withColumn(
        "is_settled", expr(f"NOT is_cut OR {' AND '.join(fill_conditions)}")
    )
    return checked_df.filter("if(is_settled, is_day, is_oldest)").select(
        *DAY_KEY, *MEASUREMENT_COLUMNS, "is_settled"
    )
