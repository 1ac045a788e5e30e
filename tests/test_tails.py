"""Tests for the latest panel rows per city, and for forecasts that supplement a lagging archive with live data."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from plumecast.definitions import load_sql_definition
from plumecast.operators.panel import get_candidate_tails, get_panel_tails
from plumecast.plans.bridging import forecast_from_live
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table
from tests.building import (
    copy_tables,
    day,
    timestamp_at_hour,
    make_city_rows,
    make_live_body,
    make_location_body,
    collect_sorted_tuples,
    write_tables,
)
from tests.by_hand import ReferenceModel, assert_rows_match
from tests.comparing import assert_same_rows, run_sql_definition, run_sql


@pytest.mark.parametrize(("count", "most_to_broadcast"), [(1, 1000), (5, 1000), (3, 0)])
def test_tails_match_last_rows_of_full_panel(
    spark, tmp_path, uncoalesced, monkeypatch, count, most_to_broadcast
):
    monkeypatch.setattr(
        "plumecast.operators.panel.MAX_BROADCAST_CITIES", most_to_broadcast
    )
    rng = random.Random(count)
    air_rows = []
    weather_rows = []
    for city in map(str, range(300)):
        num_days, missing_rate, max_copies = map(
            rng.choice, ([1, 4, 30, 60], [0, 0, 0.3, 0.95], [1, 1, 2, 9])
        )
        for offset in range(rng.choice([num_days, num_days, 70])):
            values = [
                (
                    rng.choice([None, math.nan])
                    if rng.random() < missing_rate
                    else offset + 1.0
                )
                for _ in range(3)
            ]
            weather_rows += [(city, day(offset), *values)] * rng.randint(
                rng.random() > missing_rate, max_copies
            )
            air_rows += (
                [(city, day(offset), *[1.0] * 6, offset)]
                * rng.randint(rng.random() > 0.1, max_copies)
                * (offset < num_days)
            )
    data_dir = write_tables(tmp_path, daily_air=air_rows, daily_weather=weather_rows)
    tables = [
        read_table(spark, data_dir, name).repartition(3)
        for name in ("daily_air", "daily_weather")
    ]
    qualify_clause = f"QUALIFY row_number() OVER (PARTITION BY city ORDER BY obs_date DESC) <= {count}"
    assert_same_rows(
        get_panel_tails(*tables, count),
        run_sql(
            data_dir, f"FROM ({load_sql_definition('build_panel')}) {qualify_clause}"
        ),
    )
    city_counts_df = (
        get_candidate_tails(*tables, count)
        .select("city", "is_settled")
        .distinct()
        .groupBy("is_settled")
        .count()
    )
    assert (
        all(
            num_cities > 30
            for (num_cities,) in collect_sorted_tuples(city_counts_df, "count")
        )
        and city_counts_df.count() == 2
    )


def test_forecast_from_live_matches_reference_on_sample_data(
    spark, sample_dir, tmp_path
):
    archive_filter = "obs_date <= '2026-05-27'"
    panel_sql = f"""
        WITH daily_weather AS (FROM main.daily_weather WHERE {archive_filter}), given_air AS (
            FROM ({load_sql_definition("air_days")}) WHERE {archive_filter}
            UNION ALL SELECT * EXCLUDE readings FROM ({load_sql_definition("provisional_days")})
        ) FROM ({load_sql_definition("filled_panel")}) ORDER BY obs_date"""
    series = defaultdict(list)
    provisional_by_city = defaultdict(list)
    model = ReferenceModel(sample_dir)
    expected = []
    for row in run_sql(sample_dir, panel_sql).to_pylist():
        series[row["city"]].append(row)
    for row in (
        run_sql_definition(sample_dir, "provisional_days")
        .sort_by("obs_date")
        .to_pylist()
    ):
        provisional_by_city[row["city"]].append(row)
    for city, rows in series.items():
        if len(rows) >= 14:
            predicted, provisional_rows = (
                model.predict(model.features(rows)[-14:]),
                provisional_by_city[city],
            )
            live_summary = sum(row["readings"] for row in provisional_rows), [
                row["aqi"] for row in provisional_rows
            ]
            expected.append(
                (
                    city,
                    *live_summary,
                    rows[-1]["obs_date"] + timedelta(1),
                    predicted,
                    int(predicted),
                )
            )
    assert {bool(observations) for _, observations, *_ in expected} == {True, False}
    assert_rows_match(forecast_from_live(spark, sample_dir, str(tmp_path)), expected)
    assert_same_rows(
        Store(spark, f"{tmp_path}/provisional_days").read(),
        run_sql_definition(sample_dir, "provisional_days"),
    )
    assert not Store(spark, f"{tmp_path}/quarantine/live_responses").read().isEmpty()


def test_live_data_replaces_archive_after_cutoff_and_completes_window(
    spark, odd_dir, tmp_path
):
    polls = [
        (timestamp_at_hour(-1), "999"),
        (timestamp_at_hour(0), "999"),
        (timestamp_at_hour(0), "35"),
        (timestamp_at_hour(1), "35"),
        (timestamp_at_hour(24), "75"),
    ]
    write_tables(
        tmp_path,
        cities=make_city_rows("甲", "乙"),
        location_responses=[
            (i, name, timestamp_at_hour(0), 200, make_location_body("A"))
            for i, name in enumerate("甲乙")
        ],
        live_responses=[
            (
                i,
                "A",
                timestamp_at_hour(30),
                200,
                make_live_body(observed_at, 1, pm2p5=pm25),
            )
            for i, (observed_at, pm25) in enumerate(polls)
        ],
        daily_air=[
            ("甲", timestamp_at_hour(24 * offset).date(), *[1.0] * 6, 400)
            for offset in range(-12, 9)
        ],
        daily_weather=[],
    )
    data_dir = copy_tables(odd_dir, tmp_path, "model_weights", "model_scalers")
    forecasts_df = forecast_from_live(
        spark, data_dir, cut_off=timestamp_at_hour(-1).date()
    )
    assert collect_sorted_tuples(forecasts_df.drop("predicted", "forecast")) == [
        ("甲", 3, [50, 100], timestamp_at_hour(48).date())
    ]
