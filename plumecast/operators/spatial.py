"""Geospatial nearest-neighbour search for cities, and spatial interpolation of their missing days."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, least, lit, row_number

from plumecast.columns import DAY_KEY
from plumecast.operators.series import repartition_by_city, filter_by_period
from plumecast.periods import Period
from plumecast.session import materialize_table

EARTH_RADIUS_KM = 6371
# Number of times the globe's bounding cube is halved along each axis. Level 0 cells, the finest, are under 1 m wide.
GRID_LEVELS = 24

_AXES = {"x": "cos(lat) * cos(lon)", "y": "cos(lat) * sin(lon)", "z": "sin(lat)"}


def _cell(steps: tuple[int, ...] = (0, 0, 0)) -> str:
    """Return the SQL expression for a row's grid cell at its ``level``, offset by ``steps`` cells along each axis."""
    coordinates = [
        f"shiftright({axis}, level) + {step} AS {axis}"
        for axis, step in zip(_AXES, steps, strict=True)
    ]
    return f"struct(level, {', '.join(coordinates)})"


def _explode_grid_levels(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "level", expr(f"explode(sequence(0, {GRID_LEVELS + 1}))")
    ).withColumn("cell", expr(_cell()))


def _top_n_per_group(
    df: DataFrame, partition_by: list[str], order_by: list[str], n: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_by).orderBy(*map(expr, order_by))
    )
    return df.withColumn("rank", rank).filter(col("rank") <= n).drop("rank")


def find_nearest_cities(cities: DataFrame, k: int = 5) -> DataFrame:
    """Find each ``city``'s exact ``k`` nearest neighbours, as ``neighbour`` and ``km``. Ties go to the lower ordinal.

    For each city, find the smallest enclosing grid cell with at least ``k`` other cities. Its nearest neighbours are
    no farther than that cell's diagonal, so they lie in the 3x3x3 block of cells around it at the next coarser level.
    Only those cells are joined, which keeps the candidate pairs linear in the number of cities even in dense clusters.
    Cities without finite coordinates are excluded.
    """
    coordinates = cities.selectExpr(
        "city", "ordinal", "radians(air_lat) AS lat", "radians(air_lon) AS lon"
    )
    grid_columns = {
        axis: expr(f"int(({position} + 1) * {2 ** (GRID_LEVELS - 1)})")
        for axis, position in _AXES.items()
    }
    points = coordinates.filter("abs(lat) + abs(lon) < double('inf')").withColumns(
        grid_columns
    )
    # Among cities with identical coordinates, only the first k + 1 by ordinal can be selected as neighbours.
    candidates = _explode_grid_levels(
        materialize_table(_top_n_per_group(points, ["lat", "lon"], ["ordinal"], k + 1))
    )
    dense_cells = materialize_table(
        candidates.groupBy("cell").count().filter(col("count") > k)
    )
    min_levels = (
        _explode_grid_levels(points)
        .join(dense_cells, "cell", "left_semi")
        .groupBy("city")
        .agg(F.min("level").alias("own"))
    )
    query_points = points.join(min_levels, "city", "left").withColumn(
        "level", least(col("own") + 1, lit(GRID_LEVELS + 1))
    )
    search_cells = expr(
        f"explode(array({', '.join(map(_cell, product((-1, 0, 1), repeat=3)))})) AS cell"
    )
    pairs = query_points.select("city", "lat", "lon", search_cells).join(
        candidates.selectExpr(
            "cell", "city AS neighbour", "ordinal", "lat AS to_lat", "lon AS to_lon"
        ),
        "cell",
    )
    haversine = "pow(sin((to_lat - lat) / 2), 2) + cos(lat) * cos(to_lat) * pow(sin((to_lon - lon) / 2), 2)"
    distance_km = expr(
        f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least(greatest({haversine}, 0), 1)))"
    )
    distances = pairs.filter("city != neighbour").select(
        "city", "neighbour", "ordinal", distance_km.alias("km")
    )
    # Round distances to the micrometre so that floating-point error does not affect tie-breaking.
    return _top_n_per_group(distances, ["city"], ["rint(km * 1e9)", "ordinal"], k).drop(
        "ordinal"
    )


def estimate_missing_days(
    daily: DataFrame, cities: DataFrame, neighbours: DataFrame, period: Period
) -> DataFrame:
    """Estimate the AQI for each city's missing dates in ``period`` from the ``neighbours`` with data on those dates.

    Uses inverse squared distance weighting, with distances clamped to at least 1 km. ``city_mae`` is the mean absolute
    error of the same estimate on the city's observed dates. Series are shuffled as arrays and exploded afterwards.
    """
    series = (
        filter_by_period(daily, period)
        .groupBy("city")
        .agg(expr("collect_list(struct(obs_date, aqi)) AS points"))
    )
    weights = neighbours.selectExpr(
        "city", "neighbour", "1 / pow(greatest(km, 1), 2) AS weight"
    ).union(cities.selectExpr("city", "city", "NULL"))
    date_range = f"sequence(DATE '{period.start}', DATE '{period.end}')"
    date_spine = f"transform({date_range}, day -> named_struct('obs_date', day, 'aqi', int(NULL)))"
    weighted_series = weights.join(
        series.withColumnRenamed("city", "neighbour"), "neighbour"
    ).select("city", "weight", "points")
    partitioned = repartition_by_city(
        weighted_series.union(cities.selectExpr("city", "NULL", date_spine))
    )
    estimates = (
        partitioned.select("city", "weight", inline("points"))
        .groupBy(*DAY_KEY)
        .agg(
            expr("max(aqi) FILTER (WHERE weight IS NULL) AS measured"),
            expr("int(count(weight)) AS donors"),
            expr("sum(weight * aqi) / sum(weight) AS estimated_aqi"),
        )
    )
    with_mae = estimates.withColumn(
        "city_mae", expr("avg(abs(estimated_aqi - measured)) OVER (PARTITION BY city)")
    )
    return with_mae.filter("measured IS NULL").drop("measured")
