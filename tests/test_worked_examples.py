"""Job tests on small inputs with manually calculated expected results."""

import math
from datetime import date

import pytest

from plumecast.jobs import JOBS
from tests.building import (
    day,
    timestamp_at_hour,
    make_city_rows,
    make_live_body,
    write_tables,
)
from tests.by_hand import assert_rows_match


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        return JOBS[job_name](
            spark,
            write_tables(
                tmp_path,
                **{"cities": make_city_rows("甲"), "daily_weather": []} | tables
            ),
        )

    return run_job


def make_air_row(date_or_offset, aqi, city="甲", pm25=None, pm10=None, o3=None):
    return (
        city,
        date_or_offset if isinstance(date_or_offset, date) else day(date_or_offset),
        pm25,
        pm10,
        o3,
        None,
        None,
        None,
        aqi,
    )


def make_air_series(aqi_values):
    return [make_air_row(offset, aqi) for offset, aqi in enumerate(aqi_values)]


def make_hourly_reading(hour, delay_hours=1, station=1, pm25=1.0, o3=1.0):
    return (
        "甲",
        station,
        timestamp_at_hour(hour),
        timestamp_at_hour(hour + delay_hours),
        pm25,
        1.0,
        o3,
        1.0,
        1.0,
        1.0,
    )


def test_plan_backfill(run):
    air_rows = [
        make_air_row(date(2023, 1, 1), 1),
        make_air_row(date(2023, 1, 4), 1),
        make_air_row(date(2026, 6, 1), 1),
        make_air_row(0, 1, "未列"),
    ]
    expected = [
        ("甲", "air", date(2023, 1, 2), date(2023, 1, 3), 2, 30.0, 110.0),
        ("甲", "air", date(2023, 1, 5), date(2026, 5, 31), 1243, 30.0, 110.0),
        ("甲", "weather", date(2023, 1, 1), date(2026, 6, 5), 1252, 30.1, 110.1),
    ]
    assert_rows_match(run("plan_backfill", daily_air=air_rows), expected)


def test_station_health(run):
    readings = [
        make_hourly_reading(0),
        make_hourly_reading(0),
        make_hourly_reading(0, 9, pm25=math.nan),
        make_hourly_reading(1, 2, pm25=-1.0),
        make_hourly_reading(30, 2.5),
    ]
    expected = [("甲", 1, 3, 1, 1, 1, 1, 29), ("甲", 2, 1, 0, 0, 0, 0, None)]
    assert_rows_match(
        run(
            "station_health",
            hourly_readings=[*readings, make_hourly_reading(0, station=2)],
        ),
        expected,
    )


def test_reconcile_daily_aqi(run):
    # PM2.5 readings of 35, 75 and 115 µg map to AQI values of 50, 100 and 150.
    readings = [
        make_hourly_reading(0, pm25=35.0),
        make_hourly_reading(48, pm25=75.0),
        make_hourly_reading(72, pm25=115.0),
    ]
    air_rows = [
        make_air_row(date(2025, 12, day_of_month), aqi)
        for day_of_month, aqi in [(1, 56), (2, 1), (3, 94), (9, 1)]
    ]
    expected = [("甲", 2, 1, 1, 0.0, 6.0, date(2025, 12, 1))]
    assert_rows_match(
        run("reconcile_daily_aqi", hourly_readings=readings, daily_air=air_rows),
        expected,
    )


def test_ozone_peak_8h(run):
    readings = [
        make_hourly_reading(0, o3=40.0),
        *[make_hourly_reading(hour, o3=180.0) for hour in range(12, 18)],
        make_hourly_reading(24, o3=80.0),
    ]
    expected = [
        ("甲", date(2025, 12, 1), 160.0, 180.0, 10, 50.0, 75.0),
        ("甲", date(2025, 12, 2), 80.0, None, None, 25.0, None),
    ]
    assert_rows_match(run("ozone_peak_8h", hourly_readings=readings), expected)


def test_screen_readings_window_spans_month_boundary(run):
    # The neighbours of 175 are 35, 30, 34 and 100, with a median of 34.5. Those of 100 have a median of 34.
    pm25_by_hour = {-3: 35.0, -2: -9.0, -1: 175.0, 0: 30.0, 1: 34.0, 2: 100.0, 3: None}
    readings = [
        make_hourly_reading(hour, pm25=value) for hour, value in pm25_by_hour.items()
    ]
    expected = [
        ("甲", date(2025, 11, 30), 18, 1, 1, 90, 50),
        ("甲", date(2025, 12, 1), 23, 0, 0, 74, 74),
    ]
    assert_rows_match(run("screen_readings", hourly_readings=readings), expected)


def test_daily_envelope(run):
    air_rows = [
        make_air_row(0, 30),
        make_air_row(0, 30),
        make_air_row(0, 90, "乙"),
        make_air_row(0, 90, "丙"),
        make_air_row(0, 1, "未列"),
        make_air_row(1, 7, "丙"),
    ]
    expected = [
        ("甲省", day(0), 3, 30, 90, 70.0, "甲", "乙"),
        ("甲省", day(1), 1, 7, 7, 7.0, "丙", "丙"),
    ]
    assert_rows_match(
        run(
            "daily_envelope",
            daily_air=air_rows,
            cities=make_city_rows("甲", "乙", "丙"),
        ),
        expected,
    )


def test_series_profile(run):
    air_rows = [
        make_air_row(0, 1, "乙"),
        make_air_row(0, 1, "乙"),
        make_air_row(1, 1, "乙"),
        ("乙", day(5), *[1.0] * 6, 1),
    ]
    expected = [
        ("甲", True, 0, 0, None, None, 0, 0, 0, 0),
        ("乙", False, 3, 1, day(0), day(5), 6, 3, 2, 2),
    ]
    assert_rows_match(
        run(
            "series_profile",
            daily_air=air_rows,
            daily_weather=[("乙", day(1), None, None, None)],
        ),
        expected,
    )


def test_seasonal_profile(run):
    air_rows = [
        make_air_row(date(2024, 12, 1), 10, pm25=4.0),
        make_air_row(date(2025, 2, 1), 20, pm25=8.0),
    ]
    air_rows.append(make_air_row(date(2025, 3, 1), 60, o3=5.0))
    expected = [
        (2024, 1, 1, 10.0, 10, 4.0, None),
        (2024, 0, 1, 10.0, 10, 4.0, None),
        (2025, 1, 1, 20.0, 20, 8.0, None),
        (2025, 2, 1, 60.0, 60, None, 5.0),
        (2025, 0, 2, 40.0, 60, 8.0, 5.0),
        (0, 1, 2, 15.0, 20, 6.0, None),
        (0, 2, 1, 60.0, 60, None, 5.0),
        (0, 0, 3, 30.0, 60, 6.0, 5.0),
    ]
    assert_rows_match(
        run("seasonal_profile", daily_air=air_rows).drop("province"), expected
    )


def test_monthly_trend(run):
    air_rows = [
        make_air_row(date(2024, 1, 9), 10),
        make_air_row(date(2024, 2, 1), 20),
        make_air_row(date(2024, 2, 2), 60),
        make_air_row(date(2025, 1, 5), 70),
    ]
    expected = [
        ("甲", date(2024, 1, 1), 1, 10.0, None, 10.0),
        ("甲", date(2024, 2, 1), 2, 40.0, None, 30.0),
        ("甲", date(2025, 1, 1), 1, 70.0, 10.0, 50.0),
    ]
    assert_rows_match(run("monthly_trend", daily_air=air_rows), expected)


def test_pollution_episodes(run):
    expected = [
        ("甲", day(0), day(2), 3, 160, day(1), 140.0),
        ("甲", day(4), day(4), 1, 101, day(4), 101.0),
        ("甲", day(6), day(6), 1, 102, day(6), 102.0),
    ]
    assert_rows_match(
        run(
            "pollution_episodes",
            daily_air=[
                *make_air_series([100, 160, 160, 99, 101]),
                make_air_row(6, 102),
            ],
        ),
        expected,
    )


def test_dominant_pollutants(run):
    air_rows = [
        make_air_row(0, 1, pm25=35.0, pm10=50.0),
        make_air_row(1, 1, pm25=75.0),
        make_air_row(2, 1, pm25=35.0, o3=200.0),
        make_air_row(3, 1),
    ]
    expected = [("甲省", 1, "pm25", 2, 2 / 3, 75.0), ("甲省", 1, "o3", 1, 1 / 3, 100.0)]
    assert_rows_match(run("dominant_pollutants", daily_air=air_rows), expected)


def test_weather_effects(run):
    weather_rows = [("甲", day(offset), offset + 1.0, 0.0, None) for offset in range(3)]
    expected = [
        ("temperature", 0, 3, 0.5),
        ("temperature", 1, 2, -1.0),
        ("temperature", 2, 1, None),
    ]
    expected += [("precipitation", lag, 3 - lag, None) for lag in range(3)]
    expected += [("wind_speed", lag, 0, None) for lag in range(3)]
    assert_rows_match(
        run(
            "weather_effects",
            daily_air=make_air_series([10, 30, 20]),
            daily_weather=weather_rows,
        ).drop("city"),
        expected,
    )


def test_aqi_autocorrelation(run):
    expected = [
        (1, 3, -0.5),
        (2, 2, 1.0),
        (3, 1, None),
        *[(lag, 0, None) for lag in range(4, 15)],
    ]
    assert_rows_match(
        run(
            "aqi_autocorrelation",
            daily_air=[*make_air_series([1, 3, 2]), make_air_row(40, 4)],
        ).drop("city"),
        expected,
    )


def test_feature_drift(run):
    drift_df = run(
        "feature_drift",
        daily_air=[
            make_air_row(0, 10),
            make_air_row(1, 30, pm25=2.0),
            make_air_row(400, 30),
            make_air_row(401, 50),
        ],
    )
    expected = [
        ("aqi", 2, 2, 20.0, 40.0, 2.0, 0.5),
        ("pm25", 1, 0, 2.0, None, None, None),
        ("wind_speed", 2, 2, 0.0, 0.0, None, 0.0),
    ]
    assert drift_df.count() == 10
    assert_rows_match(
        drift_df.filter("feature IN ('aqi', 'pm25', 'wind_speed')"), expected
    )


def test_fold_scalers(run):
    # Four sequences give two folds, with 16 and 17 training rows. The variance of the integers 1 to n is (n² - 1) / 12.
    scalers_df = run("fold_scalers", daily_air=make_air_series(range(1, 19))).filter(
        "feature IN ('aqi', 'co', 'wind_speed')"
    )
    expected = [
        (1, "aqi", 16, 8.5, 21.25**0.5),
        (1, "co", 0, None, None),
        (1, "wind_speed", 16, 0.0, 1.0),
    ]
    expected += [
        (2, "aqi", 17, 9.0, 24**0.5),
        (2, "co", 0, None, None),
        (2, "wind_speed", 17, 0.0, 1.0),
    ]
    assert_rows_match(scalers_df, expected)


def test_select_best_features(run):
    # The three training rows have mean-centred AQI values of -1, 1, 0, so lag 1 is 0, -1, 1 and lag 2 is 0, 0, -1.
    air_rows = [
        make_air_row(offset, aqi, pm10=-float(aqi))
        for offset, aqi in enumerate([1, 3, 2, 500])
    ]
    expected = [
        ("pm10", 1, -1.0, None),
        ("day", 2, 0.5, 1 / 3),
        ("day_of_week", 3, 0.5, 1 / 3),
    ]
    expected += [("aqi_lag_1", 4, -0.5, 1 / 3), ("aqi_lag_2", 5, 0.0, 0.0)]
    assert_rows_match(run("select_best_features", daily_air=air_rows), expected)


def test_baseline_skill(run):
    # The targets are 180 and 190, with a variance of 25. On a linear trend, each baseline underpredicts by a constant.
    expected = [
        ("last", 2, 100.0, 10.0, -3.0),
        ("mean_3", 2, 400.0, 20.0, -15.0),
        ("mean_7", 2, 1600.0, 40.0, -63.0),
    ]
    assert_rows_match(
        run("baseline_skill", daily_air=make_air_series(range(0, 200, 10))).drop(
            "city"
        ),
        expected,
    )


def test_live_index_check(run):
    polls = [(0, 1, "35"), (0, 50, "35"), (1, 94, "75"), (2, "NA", "75")]
    bodies = [
        make_live_body(timestamp_at_hour(hour), aqi, pm2p5=pm25)
        for hour, aqi, pm25 in polls
    ]
    response_rows = [
        (i, "A", timestamp_at_hour(9), 200, body) for i, body in enumerate(bodies)
    ]
    assert_rows_match(
        run("live_index_check", live_responses=response_rows), [("A", 3, 2, 1, -3.0, 6)]
    )


def test_latest_window(run):
    features = [
        "pm25",
        "pm10",
        "o3",
        "so2",
        "no2",
        "co",
        "aqi",
        "temperature",
        "precipitation",
        "wind_speed",
    ]
    air_rows = [*make_air_series(range(4, 64, 2)), make_air_row(0, 1, "短")]
    scaler_rows = [("current", feature, 4.0, 2.0) for feature in features]
    (row,) = run(
        "latest_window", daily_air=air_rows, model_scalers=scaler_rows
    ).collect()
    assert (row.city, row.first_date, row.last_date, len(row.x)) == (
        "甲",
        date(2025, 1, 17),
        date(2025, 1, 30),
        14,
    )
    assert row.x[0] == [
        0,
        0,
        0,
        0,
        0,
        0,
        16,
        -2,
        -2,
        -2,
        1,
        17,
        4,
        1,
        15,
        14,
        13,
        12,
        11,
        10,
        9,
        14,
        12,
    ]


def test_city_name_check(run):
    city_names = [("甲市", "甲"), ("甲县", "甲"), ("神农架林区", "神农架")]
    city_rows = [
        (city, i, short_name, "省", False, 0.0, 0.0, 0.0, 0.0)
        for i, (city, short_name) in enumerate(city_names)
    ]
    expected = [
        ("甲市", "甲", "甲市", True, 1),
        ("甲县", "甲", "甲市", False, 1),
        ("神农架林区", "神农架", "神农架林区", True, 0),
    ]
    assert_rows_match(run("city_name_check", cities=city_rows), expected)


def test_estimate_missing_days(run):
    # The cities lie on the equator and span the date line. The second is half as far from the first as the third is, so they are weighted 4:1.
    longitude_by_city = {"甲": 179.5, "乙": -179.5, "丙": 177.5}
    city_rows = [
        (city, i, city, "省", False, 0.0, lon, 0.0, 0.0)
        for i, (city, lon) in enumerate(longitude_by_city.items())
    ]
    air_rows = [
        make_air_row(0, 25),
        make_air_row(0, 10, "乙"),
        make_air_row(0, 60, "丙"),
        make_air_row(1, 50, "乙"),
        make_air_row(1, 100, "丙"),
        make_air_row(2, 7, "丙"),
    ]
    estimates_df = run(
        "estimate_missing_days", cities=city_rows, daily_air=air_rows
    ).filter("city = '甲'")
    expected = [
        ("甲", day(1), 2, 60.0, 5.0),
        ("甲", day(2), 1, 7.0, 5.0),
        ("甲", day(3), 0, None, 5.0),
    ]
    assert estimates_df.count() == 1247
    assert_rows_match(
        estimates_df.filter("obs_date BETWEEN '2025-01-01' AND '2025-01-04'"), expected
    )
