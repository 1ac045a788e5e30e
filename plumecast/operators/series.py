"""Common operations on daily time series.

Windows are partitioned by city. ``distinct_days`` always runs first and drops duplicates before the shuffle, so the
size of a window partition is bounded by the number of calendar days, regardless of a city's input row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from plumecast.columns import DAY_KEY
from plumecast.functions.parsing import finite_or_null
from plumecast.periods import Period
from plumecast.session import get_task_count

MAX_BROADCAST_CITIES = 500_000


def cumulative_window(key: str = "city", time: str = "obs_date") -> WindowSpec:
    """Return a window over each series from its oldest row to the current row."""
    return Window.partitionBy(key).orderBy(time)


def full_series_window(key: str = "city", time: str = "obs_date") -> WindowSpec:
    """Return a window over each full series, ordered like ``cumulative_window`` so Spark computes both in one pass."""
    return cumulative_window(key, time).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def repartition_by_city(days: DataFrame) -> DataFrame:
    """Repartition by city so that downstream windows, scoring and bucketed writes share a single shuffle.

    The partition count is explicit because that work is compute-heavy relative to the data size. Adaptive query
    execution only considers bytes and would coalesce it into a few tasks.
    """
    return days.repartition(get_task_count(days.sparkSession), "city")


def sort_series_for_write(days: DataFrame) -> DataFrame:
    """Repartition by city and sort each partition by city and date before writing."""
    return repartition_by_city(days).sortWithinPartitions(*DAY_KEY)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return rows.withColumns(
        {name: finite_or_null(name) for name, dtype in rows.dtypes if dtype == "double"}
    )


def distinct_days(rows: DataFrame) -> DataFrame:
    """Deduplicate by city and date and nullify non-finite values. Rows with the same key must be exact duplicates."""
    return nullify_non_finite(rows.dropDuplicates(list(DAY_KEY)))


def deduplicate_by_city(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and co-locate them by city. ``collect_set`` drops duplicates map-side, before the shuffle."""
    series = rows.groupBy("city").agg(
        collect_set(struct(*rows.drop("city").columns)).alias("days")
    )
    return series.select("city", inline("days"))


def conform_columns(
    rows: DataFrame, mapping: Mapping[str, str], city: str | None = None
) -> DataFrame:
    """Select, reorder and rename source columns such as ``PM2.5``, optionally adding a literal ``city`` column."""
    city_columns = [] if city is None else [lit(city).alias("city")]
    return rows.select(
        *city_columns,
        *[
            col(f"`{source.replace('`', '``')}`").alias(target)
            for source, target in mapping.items()
        ],
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, such as per-city tables, by column name. Duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_period(
    rows: DataFrame, period: Period, date_column: str = "obs_date"
) -> DataFrame:
    """Return the rows dated within ``period``."""
    return rows.filter(period.holds(date_column))


def filter_by_cities(rows: DataFrame, cities: DataFrame | Sequence[str]) -> DataFrame:
    """Return the rows for the given cities, passed as a DataFrame or a list of names.

    Use it on aggregated rows or with a broadcast table, so that raw rows are never shuffled by city.
    """
    if isinstance(cities, DataFrame):
        return rows.join(cities.select("city"), "city", "left_semi")
    return rows.filter(col("city").isin(list(cities)))


def find_pending_cities(cities: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the names of the cities that have no rows in ``stored``."""
    return cities.select("city").join(
        stored.select("city").distinct(), "city", "left_anti"
    )


def join_city_attributes(
    rows: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Inner join the rows with ``cities`` to add the given ``columns``.

    The city table grows with the data, so there is no broadcast hint and Spark decides based on its size.
    """
    return rows.join(cities.select("city", *columns), "city")


def add_series_row_number(
    rows: DataFrame, output_column: str, newest_first: bool = False
) -> DataFrame:
    """Add a 1-based row number within each city, ordered by date."""
    city_window = (
        Window.partitionBy("city").orderBy(desc("obs_date"))
        if newest_first
        else cumulative_window()
    )
    return rows.withColumn(output_column, row_number().over(city_window))


def newest_rows(
    rows: DataFrame, count: int, within: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the latest ``count`` rows per city and ``within`` group. Each task shuffles only its local top rows."""
    recency_rank = row_number().over(
        Window.partitionBy(*within, "city").orderBy(desc("obs_date"))
    )
    return (
        rows.withColumn("_age", recency_rank).filter(col("_age") <= count).drop("_age")
    )


def collect_history(days: DataFrame, value_column: str = "aqi") -> DataFrame:
    """Collect each city's values into a ``history`` array, oldest first."""
    history = expr(
        f"sort_array(collect_list(struct(obs_date, {value_column}))).{value_column} AS history"
    )
    return days.groupBy("city").agg(history)


def recent_rows(days: DataFrame, count: int) -> DataFrame:
    """Return each city's latest ``count`` rows, with its full AQI ``history`` as an array, oldest first."""
    value_columns = [name for name in days.columns if name not in DAY_KEY]
    series = days.groupBy("city").agg(
        sort_array(collect_list(struct("obs_date", *value_columns))).alias("rows")
    )
    tail_sql = f"slice(rows, -least(size(rows), {count}), {count})"
    return series.selectExpr("city", "rows.aqi AS history", f"inline({tail_sql})")
