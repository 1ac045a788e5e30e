"""Tests for AQI trends adjusted for seasonality and weather."""

import math
from datetime import date

import numpy as np
import pytest

from plumecast.columns import WEATHER_COLUMNS
from plumecast.plans.explore import weather_adjusted_trend
from tests.building import day, write_tables
from tests.by_hand import assert_rows_match
from tests.comparing import run_sql_definition


def reference_trends(data_dir, min_samples):
    lagged_weather = {
        (row["city"], day(1, row["obs_date"])): row
        for row in run_sql_definition(data_dir, "weather_days").to_pylist()
    }
    series = {}
    for row in run_sql_definition(data_dir, "air_days").to_pylist():
        weather_features = [
            lagged_weather.get((row["city"], row["obs_date"]), {}).get(name)
            for name in WEATHER_COLUMNS
        ]
        t = (row["obs_date"] - date(2023, 1, 1)).days / 365.25
        samples = series.setdefault(row["city"], [])
        if None not in weather_features:
            samples.append(
                [
                    1,
                    t,
                    math.sin(2 * math.pi * t),
                    math.cos(2 * math.pi * t),
                    *weather_features,
                    row["aqi"],
                ]
            )
    for city, rows in series.items():
        if len(rows) < min_samples:
            yield city, len(rows), None, None, None
            continue
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        weights = np.linalg.lstsq(
            np.vstack([x, np.eye(7)[1:]]), np.append(y, np.zeros(6))
        )[0]
        yield city, len(rows), np.polyfit(x[:, 1], y, 1)[0], weights[1], math.sqrt(
            np.mean((x @ weights - y) ** 2)
        )


@pytest.mark.parametrize(
    ("folder", "min_samples"), [("sample_dir", 365), ("odd_dir", 20)]
)
def test_trends_match_least_squares_reference(spark, request, folder, min_samples):
    data_dir = request.getfixturevalue(folder)
    expected = list(reference_trends(data_dir, min_samples))
    assert {row[-1] is None for row in expected} == {True, False}
    assert_rows_match(
        weather_adjusted_trend(spark, data_dir, min_samples=min_samples), expected
    )


def test_adjustment_removes_trend_explained_by_wind(spark, tmp_path):
    wind_speeds = [offset // 100 + offset * 7 % 11 for offset in range(1100)]
    series = {
        "windy": [200 - 5 * speed for speed in wind_speeds],
        "flat": [80] * 365,
        "short": [80] * 364,
    }
    air_rows = [
        (city, day(offset + 1), *[None] * 6, aqi)
        for city, values in series.items()
        for offset, aqi in enumerate(values)
    ]
    weather_rows = [
        (city, day(offset), 10.0, 0.0, float(speed))
        for city in series
        for offset, speed in enumerate(wind_speeds)
    ]
    trends_df = weather_adjusted_trend(
        spark,
        write_tables(tmp_path, daily_air=air_rows * 2, daily_weather=weather_rows * 2),
    )
    flat, short, windy = trends_df.orderBy("city").collect()
    assert (
        windy.raw_trend < -15 and abs(windy.adjusted_trend) < 0.1 and windy.rmse < 0.1
    )
    assert (flat, short) == (("flat", 365, 0, 0, 0), ("short", 364, None, None, None))
