"""Compare the nearest-city search against a brute-force distance calculation."""

import numpy as np

from plumecast.operators.spatial import find_nearest_cities
from plumecast.session import create_local_df
from tests.by_hand import assert_rows_match


def test_nearest_neighbours_are_exact_for_clustered_polar_and_isolated_points(spark):
    rng = np.random.default_rng(0)
    scattered = rng.uniform([-90, -180], [90, 180], (200, 2))
    clustered = rng.normal([30, 114], 0.01, (400, 2))
    coordinates = np.concatenate(
        [
            scattered,
            clustered,
            [[30.0, 114.0]] * 300,
            [[90.0, 0.0], [0.0, 0.0], [0.0, 180.0]],
        ]
    )
    rows = [(str(i), i, *lat_lon) for i, lat_lon in enumerate(coordinates.tolist())] + [
        ("nowhere", -1, np.nan, 0.0)
    ]
    lat, lon = np.radians(coordinates.T)
    points = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    expected = []
    for city, point in enumerate(points):
        distances_km = (
            2
            * 6371
            * np.arcsin(np.minimum(np.linalg.norm(points - point, axis=1) / 2, 1))
        )
        nearest = [
            neighbour
            for neighbour in np.argsort(distances_km, kind="stable")[:6]
            if neighbour != city
        ][:5]
        expected += [
            (str(city), str(neighbour), distances_km[neighbour])
            for neighbour in nearest
        ]
    cities_df = create_local_df(
        spark, rows, "city string, ordinal bigint, air_lat double, air_lon double"
    )
    assert_rows_match(find_nearest_cities(cities_df), expected)
