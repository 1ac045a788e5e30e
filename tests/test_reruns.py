"""Tests for persisted job outputs, reruns and recovery after an interruption."""

import json
from collections import ChainMap
from datetime import date, datetime

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from plumecast.columns import DAY_KEY, MEASUREMENT_COLUMNS
from plumecast.definitions import load_sql_definition
from plumecast.errors import MissingInputError
from plumecast.model.forecaster import load_scaler
from plumecast.periods import Period
from plumecast.plans import (
    deliveries,
    explore,
    features,
    forecast,
    ingest,
    live,
    publishing,
    readings,
)
from plumecast.sources.exports import write_table
from plumecast.sources.store import Store
from tests.building import (
    make_air_body,
    copy_tables,
    list_parquet_files,
    timestamp_at_hour,
    make_city_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.by_hand import ReferenceModel, assert_rows_match, build_panel_by_city
from tests.comparing import assert_same_rows, run_sql_definition, run_sql


def read_stored_table(spark, output_dir, table_name):
    return Store(spark, f"{output_dir}/{table_name}").read()


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in sorted(directory.glob("part*"))
        for line in file.read_bytes().splitlines()
    ]


def copy_with_daily_files(source_dir, target_dir, file_ids):
    """Copy the input tables to the target directory, including only the given daily files."""
    copy_tables(source_dir, target_dir, "daily_air", "daily_weather", "model_scalers")
    daily_files = pq.read_table(
        f"{source_dir}/daily_files.parquet", filters=[("file_id", "in", file_ids)]
    )
    pq.write_table(daily_files, target_dir / "daily_files.parquet")
    return str(target_dir)


def test_ingest_preserves_stored_days_and_returns_only_requested_period(
    spark, tmp_path
):
    city_start_times = [
        ("甲", datetime(2023, 5, 1)),
        ("甲", datetime(2025, 5, 1)),
        ("乙", datetime(2025, 5, 1)),
    ]
    responses = [
        (response_id, city, timestamp_at_hour(0), 200, make_air_body(start, 3))
        for response_id, (city, start) in enumerate(city_start_times)
    ]
    data_dir = write_tables(
        tmp_path, cities=make_city_rows("甲", "乙"), air_responses=responses
    )
    ingest.ingest_air_history(
        spark, data_dir, str(tmp_path), Period.parse("2025-01-01:2025-12-31")
    )
    rerun_df = ingest.ingest_air_history(
        spark, data_dir, str(tmp_path), Period.parse("2023-01-01:2023-12-31")
    )
    assert collect_sorted_tuples(rerun_df, "city", "obs_date") == [
        ("甲", date(2023, 5, 1))
    ]
    assert collect_sorted_tuples(
        read_stored_table(spark, tmp_path, "daily_air"), "city", "file_row", "obs_date"
    ) == [
        ("乙", 1, date(2025, 5, 1)),
        ("甲", 1, date(2025, 5, 1)),
        ("甲", 2, date(2023, 5, 1)),
    ]


def test_valid_weather_outside_period_returns_empty(spark, odd_dir, tmp_path):
    assert not ingest.ingest_weather(spark, odd_dir, str(tmp_path)).isEmpty()
    assert ingest.ingest_weather(
        spark, odd_dir, str(tmp_path), Period.parse("1999-01-01:1999-01-31")
    ).isEmpty()


def test_validation_quarantines_every_rejected_response_with_its_body(
    spark, odd_dir, tmp_path
):
    ingest.validate_responses(spark, odd_dir, str(tmp_path))
    for source in ("air", "weather", "location", "live"):
        verdicts_sql = load_sql_definition(f"{source}_verdicts")
        expected_rejects = run_sql(
            odd_dir,
            f"SELECT response_id, body, verdict FROM ({verdicts_sql}) WHERE verdict <> 'ok'",
        )
        assert expected_rejects.num_rows > 0
        assert_same_rows(
            read_stored_table(spark, tmp_path, f"quarantine/{source}_responses")[
                expected_rejects.column_names
            ],
            expected_rejects,
        )


def test_complete_holdout_is_reused(spark, tmp_path):
    def ingest_holdout(value):
        response = (
            1,
            "甲",
            timestamp_at_hour(0),
            200,
            make_air_body(datetime(2026, 2, 1), 3, value),
        )
        data_dir = write_tables(
            tmp_path, cities=make_city_rows("甲"), air_responses=[response]
        )
        return collect_sorted_tuples(
            ingest.ingest_air_holdout(spark, data_dir, f"{tmp_path}/out")
        )

    assert (
        ingest_holdout(None)
        == ingest_holdout(99.0)
        == [("甲", date(2026, 2, 1), 15, 25, 40, 8, 15, 0.5, 25)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_weather, "weather_responses"),
        (live.live_snapshot, "live_responses"),
    ],
)
def test_source_outage_preserves_existing_table(spark, odd_dir, tmp_path, job, table):
    job(spark, odd_dir, f"{tmp_path}/out")
    copy_tables(odd_dir, tmp_path, "cities", "location_responses")
    outage_dir = write_tables(
        tmp_path, **{table: [(1, "007", timestamp_at_hour(0), 502, None)]}
    )
    assert_same_rows(
        job(spark, outage_dir, f"{tmp_path}/out"),
        run_sql_definition(odd_dir, job.__name__),
    )


def test_snapshot_reports_all_dropped_cities(spark, odd_dir, tmp_path):
    snapshot_cities = {
        city
        for (city,) in collect_sorted_tuples(
            live.live_snapshot(spark, odd_dir, str(tmp_path)), "city"
        )
    }
    expected = {
        row["city"]: "observation" if row["location_id"] else "location"
        for row in run_sql_definition(odd_dir, "resolve_locations").to_pylist()
        if row["city"] not in snapshot_cities
    }
    assert set(expected.values()) == {"observation", "location"}
    assert (
        dict(
            collect_sorted_tuples(
                read_stored_table(spark, tmp_path, "dropped_cities"), "city", "step"
            )
        )
        == expected
    )


@pytest.mark.parametrize("stopped_store", ["merged_daily_air", "applied_files"])
def test_upsert_is_order_independent_and_recovers_from_interruption(
    spark, odd_dir, tmp_path, stop_at_commit, stopped_store
):
    output_dir = f"{tmp_path}/out"
    deliveries.upsert_daily_files(
        spark, copy_with_daily_files(odd_dir, tmp_path, [5, 2, 7]), output_dir
    )
    stop_at_commit(stopped_store)
    with pytest.raises(InterruptedError):
        deliveries.upsert_daily_files(spark, odd_dir, output_dir)
    assert_same_rows(
        deliveries.upsert_daily_files(spark, odd_dir, output_dir),
        run_sql_definition(odd_dir, "upsert_daily_files"),
    )
    rejects_sql = f"SELECT file_id, line_no, verdict FROM ({load_sql_definition('read_daily_files')}) WHERE verdict <> 'ok'"
    assert_same_rows(
        read_stored_table(spark, output_dir, "quarantine/daily_files").drop(
            "line", "landed_at"
        ),
        run_sql(odd_dir, rejects_sql),
    )


def test_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_at_commit
):
    output_dir = f"{tmp_path}/out"
    features.refresh_features(
        spark, copy_with_daily_files(odd_dir, tmp_path, [4, 1]), output_dir
    )
    stop_at_commit("features")
    with pytest.raises(InterruptedError):
        features.refresh_features(spark, odd_dir, output_dir)
    assert not features.refresh_features(spark, odd_dir, output_dir).isEmpty()
    rebuild_sql = f"WITH given_air AS ({load_sql_definition('upsert_daily_files')}) FROM ({load_sql_definition('current_features')})"
    store = Store(
        spark,
        f"{features.get_serving_features_dir(output_dir, load_scaler(spark, odd_dir))}/features",
    )
    assert_same_rows(store.read(), run_sql(odd_dir, rebuild_sql))
    files_before = list_parquet_files(store.path)
    assert features.refresh_features(spark, odd_dir, output_dir).isEmpty()
    assert list_parquet_files(store.path) == files_before


def test_compacting_overlapping_batches_matches_full_rebuild(spark, odd_dir, tmp_path):
    for received_period in ("2026-03-10:2026-03-20", "2026-03-01:2026-03-10"):
        compacted_df = readings.compact_readings(
            spark, odd_dir, str(tmp_path), Period.parse(received_period)
        )
    assert_same_rows(compacted_df, run_sql_definition(odd_dir, "compact_readings"))
    partition_df = Store(spark, f"{tmp_path}/compacted_readings").read(
        "part_day = '2026-03-08'"
    )
    assert_same_rows(partition_df, compacted_df.filter("date(ts) = '2026-03-08'"))


def test_panel_without_weather_warns_and_overwrites_existing_output(
    spark, odd_dir, tmp_path, caplog
):
    features.build_panel(spark, odd_dir, f"{tmp_path}/out")
    panel_df = features.build_panel(
        spark, copy_tables(odd_dir, tmp_path, "daily_air"), f"{tmp_path}/out"
    )
    assert_same_rows(panel_df, run_sql_definition(odd_dir, "air_days"))
    assert_same_rows(pq.read_table(f"{tmp_path}/out/panel"), panel_df)
    assert "no weather table" in caplog.text


def test_explore_trends_writes_city_ranking_and_correlation_matrix(
    spark, odd_dir, tmp_path
):
    explore.explore_trends(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        read_stored_table(spark, tmp_path, "city_ranking"),
        run_sql_definition(odd_dir, "rank_cities"),
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "correlations"),
        run_sql_definition(odd_dir, "pollutant_correlations"),
    )


def test_forecast_map_is_published_from_saved_bundle(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError, match="forecast_bundle"):
        forecast.publish_forecast_map(spark, odd_dir, bundle_dir=str(tmp_path))
    forecasts = dict(
        collect_sorted_tuples(
            forecast.forecast_next_day(spark, odd_dir, str(tmp_path)),
            "city",
            "forecast",
        )
    )
    assert dict(ChainMap(*read_json_lines(tmp_path / "forecast_json"))) == forecasts
    forecast.publish_forecast_map(
        spark, odd_dir, f"{tmp_path}/site", bundle_dir=str(tmp_path)
    )
    points = read_json_lines(tmp_path / "site/forecast_map")
    assert len({point["province"] for point in points}) == 2
    assert all(point["forecast"] == forecasts[point["city"]] for point in points)


def test_forecast_map_is_sorted_in_one_directory_for_any_province_count(
    spark, tmp_path, uncoalesced
):
    bundle_df = spark.range(3000).selectExpr(
        "string(id) AS city", "DATE '2026-06-02' AS forecast_date", "50 AS forecast"
    )
    write_table(bundle_df, f"{tmp_path}/forecast_bundle")
    layout_stats = []
    for num_provinces in (2, 1500):
        cities_df = bundle_df.selectExpr(
            "city",
            "-bigint(city) AS ordinal",
            f"string(int(city) % {num_provinces}) AS province",
        )
        forecast.write_forecast_map(cities_df, str(tmp_path), str(tmp_path))
        map_dir = tmp_path / "forecast_map"
        sort_keys = [
            (point["province"], point["ordinal"]) for point in read_json_lines(map_dir)
        ]
        assert len(sort_keys) == 3000 and sort_keys == sorted(sort_keys)
        layout_stats.append(
            (len(list(map_dir.rglob("*"))), (map_dir / "_table.json").stat().st_size)
        )
    assert layout_stats[0] == layout_stats[1]


def test_published_paths_contain_only_latest_release(spark, odd_dir, tmp_path):
    model = ReferenceModel(odd_dir)
    panel_by_city = build_panel_by_city(odd_dir, "upsert_daily_files")
    forecasts = {
        city: int(model.predict(model.features(rows)[-14:]))
        for city, rows in panel_by_city.items()
        if rows[13:]
    }
    columns = [*DAY_KEY, *MEASUREMENT_COLUMNS]
    expected = [
        (*map(row.get, columns), forecasts.get(city))
        for city, rows in panel_by_city.items()
        for row in rows
    ]
    for release_count in (2, 3):
        assert_rows_match(
            publishing.publish_outputs(spark, odd_dir, str(tmp_path)),
            expected,
            tolerance=0,
        )
        assert (
            len(list(tmp_path.glob("published/_superseded/*-panel")))
            == release_count - 1
        )
    assert (
        dict(ChainMap(*read_json_lines(tmp_path / "published/forecasts"))) == forecasts
    )
    panel_dataset = ds.dataset(tmp_path / "published/panel", format="csv")
    assert panel_dataset.schema.names == columns and panel_dataset.count_rows() == len(
        expected
    )
