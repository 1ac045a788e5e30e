"""Tests for the end-to-end pipeline and the CLI."""

import os
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumecast import cli
from plumecast.jobs import JOBS
from plumecast.model.forecaster import ModelStore, load_model
from plumecast.plans import end_to_end, forecast
from plumecast.sources.store import Store
from tests.building import (
    make_air_body,
    timestamp_at_hour,
    make_city_rows,
    write_tables,
)
from tests.by_hand import band
from tests.comparing import assert_same_rows, run_sql_definition

OUTPUT_PATHS = (
    "quarantine/air_responses",
    "quarantine/weather_responses",
    "daily_weather",
    "panel",
    "trends",
    "city_ranking",
    "correlations",
    "epochs",
    "forecast_json",
    "forecast_map",
    "holdout_predictions",
)


@pytest.mark.parametrize("days", [0, 14])
def test_run_without_sequences_reports_no_metrics(spark, tmp_path, days):
    responses = [
        (
            1,
            "甲",
            timestamp_at_hour(0),
            200,
            make_air_body(timestamp_at_hour(0), 24 * days),
        )
    ]
    data_dir = write_tables(
        tmp_path,
        cities=make_city_rows("甲"),
        air_responses=responses,
        weather_responses=[],
    )
    rows = end_to_end.compact_end_to_end_forecast(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert [row[-5:] for row in rows] == [(0, 0, 0, None, None)] * (days // 14)
    assert all(row.forecast is not None for row in rows)
    model_store = ModelStore(spark, f"{tmp_path}/out")
    assert (
        model_store.versions() == {"untrained": 1}
        and model_store.load("untrained").settings["epochs_trained"] == 0
    )


def test_model_trained_on_raw_responses_beats_mean_baseline(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    metrics = end_to_end.compact_end_to_end_forecast(
        spark, data_dir, str(tmp_path)
    ).first()
    panel = pq.read_table(tmp_path / "panel").to_pandas().sort_values("obs_date")
    scale = load_model(spark, str(tmp_path)).aqi_scale.spread
    targets = [
        city_df.aqi.to_numpy()[14:] / scale for _, city_df in panel.groupby("city")
    ]
    train, val = map(
        np.concatenate,
        zip(
            *[
                np.split(city_targets, [len(city_targets) * 4 // 5])
                for city_targets in targets
            ],
            strict=True,
        ),
    )
    assert (metrics.train_sequences, metrics.val_sequences) == (
        len(train),
        len(val),
    ) and len(train) >= 5000
    assert metrics.val_mse < np.mean((val - train.mean()) ** 2)


def test_every_job_has_cli_command():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        cli.get_job_parameters(parser.parse_args([name, "in", "out"]))


def test_output_table_defaults_to_job_name(spark, odd_dir, tmp_path):
    cli.run(spark, cli.build_parser().parse_args(["band_days", odd_dir, str(tmp_path)]))
    assert_same_rows(
        Store(spark, f"{tmp_path}/band_days").read(),
        run_sql_definition(odd_dir, "band_days"),
    )


def test_missing_input_table_reports_clear_error(spark, tmp_path, capsys):
    assert cli.main(["explore_trends", str(tmp_path), str(tmp_path)]) == 1
    assert capsys.readouterr().err.endswith("has no table daily_air\n")
