"""City seed data for installations that do not maintain a ``cities`` table yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumecast.functions.names import canonical_city_name
from plumecast.session import create_local_df
from plumecast.sources.tables import enforce_schema

PROVINCE = "湖北省"
FEATURED_CITIES = ("武汉", "宜昌", "神农架")

# The province's cities in canonical order: short name, then latitude and longitude for air and for weather requests.
CITY_COORDINATES = (
    ("武汉", 30.584355, 114.298572, 30.58, 114.28),
    ("黄石", 30.220074, 115.03847, 30.23, 115.03),
    ("十堰", 32.646948, 110.799435, 32.65, 110.78),
    ("宜昌", 30.695345, 111.290843, 30.70, 111.28),
    ("襄阳", 32.008637, 112.122557, 32.05, 112.13),
    ("鄂州", 30.395632, 114.894875, 30.40, 114.88),
    ("荆门", 31.035414, 112.19932, 31.03, 112.20),
    ("孝感", 30.927909, 113.926655, 30.92, 113.92),
    ("荆州", 30.332616, 112.239741, 30.33, 112.23),
    ("黄冈", 30.45389, 114.8722, 30.45, 114.88),
    ("咸宁", 29.841551, 114.322839, 29.83, 114.32),
    ("随州", 31.717497, 113.382463, 31.70, 113.38),
    ("恩施", 30.27214, 109.4795, 30.28, 109.48),
    ("仙桃", 30.366546, 113.447547, 30.37, 113.45),
    ("潜江", 30.421245, 112.892694, 30.42, 112.88),
    ("天门", 30.653061, 113.165863, 30.65, 113.17),
    ("神农架", 31.744449, 110.671525, 31.75, 110.67),
)


def build_city_dimension(
    spark: SparkSession,
    province: str = PROVINCE,
    city_coordinates: Sequence[
        tuple[str, float, float, float, float]
    ] = CITY_COORDINATES,
    featured_cities: Sequence[str] = FEATURED_CITIES,
) -> DataFrame:
    """Build a ``cities`` table for one province, assigning ordinals in the order of ``city_coordinates``."""
    rows = [
        (ordinal, name, province, name in featured_cities, *coordinates)
        for ordinal, (name, *coordinates) in enumerate(city_coordinates, start=1)
    ]
    cities_df = create_local_df(
        spark,
        rows,
        "ordinal bigint, short_name string, province string, featured boolean, "
        "air_lat double, air_lon double, weather_lat double, weather_lon double",
    )
    return enforce_schema(
        cities_df.withColumn("city", canonical_city_name(col("short_name"))), "cities"
    )
