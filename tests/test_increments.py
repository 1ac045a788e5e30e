"""A new day rewrites only its month's partition, and late data of any age gives the same result as a full rebuild."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from plumecast.definitions import load_sql_definition
from plumecast.jobs import JOBS
from plumecast.model.forecaster import load_scaler
from plumecast.plans import ledger
from plumecast.plans.features import refresh_features, get_serving_features_dir
from plumecast.plans.ledger import nightly_forecast_ledger
from plumecast.sources.daily_files import HEADER
from plumecast.sources.store import Store
from plumecast.streaming import journal
from plumecast.streaming.daily import stream_forecasts, stream_panel
from plumecast.streaming.live import stream_live_alerts
from tests.building import (
    copy_tables,
    list_parquet_files,
    day,
    timestamp_at_hour,
    write_landing_files,
    make_live_body,
    get_partition_dirs,
    collect_sorted_tuples,
)
from tests.by_hand import ReferenceModel, assert_rows_match, build_panel_by_city
from tests.comparing import assert_same_rows, run_sql_definition, run_sql

# Two years up to 2025-12-10. Both cities are missing day LATE, and the second has no data after June 2024.
LATE, NEW = -300, 344
DAY_OFFSETS_BY_CITY = {"甲": range(-380, NEW), "乙": range(-380, -190)}


@pytest.fixture
def touched(monkeypatch, tmp_path):
    """Return a function that runs a job and reports the months it reads full rows from and writes, across all stores."""
    months_read, original_read = set(), Store.read

    def spy_read(store, where="true"):
        if "part_month" in store.layout.columns:
            months = store.scan().where(where).select("part_month").distinct().collect()
            months_read.update(f"{month:%Y-%m}" for (month,) in months)
        return original_read(store, where)

    def track_months(job):
        files_before = list_parquet_files(tmp_path / "out")
        with monkeypatch.context() as patch:
            patch.setattr(Store, "read", spy_read)
            months_read.clear()
            job()
        months_written = re.findall(
            r"=(\d{4}-\d\d)",
            " ".join(
                get_partition_dirs(list_parquet_files(tmp_path / "out") - files_before)
            ),
        )
        return {"read": sorted(months_read), "written": sorted(set(months_written))}

    return track_months


@pytest.fixture
def years(spark, odd_dir, tmp_path):
    """Write two years of input. Only day LATE has a rain measurement, so backfilling it changes all later days."""
    air_rows = [
        (city, day(offset), *[5.0] * 6, 40 + offset % 50)
        for city, offsets in DAY_OFFSETS_BY_CITY.items()
        for offset in offsets
        if offset != LATE
    ]
    weather_rows = [
        (city, day(offset), offset % 9 or None, 7.0 if offset == LATE else None, 3.0)
        for city in DAY_OFFSETS_BY_CITY
        for offset in DAY_OFFSETS_BY_CITY["甲"]
    ]
    write_landing_files(
        tmp_path,
        daily_air=air_rows,
        daily_weather=weather_rows,
        daily_files=[(0, timestamp_at_hour(24), HEADER)],
    )
    return copy_tables(odd_dir, tmp_path, "model_weights", "model_scalers")


def land_daily_file(
    data_dir, file_id, day_offset, cities=(*DAY_OFFSETS_BY_CITY, "丙"), aqi=99
):
    csv_text = "\n".join(
        [HEADER, *[f"{city},{day(day_offset)},1,1,1,1,1,1,{aqi}" for city in cities]]
    )
    write_landing_files(
        data_dir, daily_files=[(file_id, timestamp_at_hour(24 * file_id), csv_text)]
    )


def reference_forecasts(data_dir):
    model = ReferenceModel(data_dir)
    for city, rows in build_panel_by_city(data_dir, "upsert_daily_files").items():
        if len(rows) >= 14:
            predicted = model.predict(model.features(rows)[-14:])
            yield city, len(rows), rows[-1]["obs_date"] + timedelta(1), predicted, int(
                predicted
            )


def test_stream_panel_updates_incrementally(spark, years, tmp_path, touched):
    def run_and_check(day_offset=None):
        if day_offset:
            write_landing_files(
                tmp_path,
                daily_air=[
                    (city, day(day_offset), *[1.0] * 6, 99)
                    for city in (*DAY_OFFSETS_BY_CITY, "丙")
                ],
            )
        assert_same_rows(
            stream_panel(spark, years, f"{tmp_path}/out"),
            run_sql_definition(years, "stream_panel"),
        )

    run_and_check()
    assert touched(lambda: run_and_check(NEW))["written"] == ["2025-12"]
    assert touched(lambda: run_and_check(LATE))["written"][0] == "2024-03"


def test_stream_forecasts_updates_incrementally(spark, years, tmp_path, touched):
    def run_and_check():
        assert_rows_match(
            stream_forecasts(spark, years, f"{tmp_path}/out"),
            list(reference_forecasts(years)),
        )

    run_and_check()
    land_daily_file(tmp_path, 1, NEW)
    assert touched(run_and_check) == {
        "read": ["2024-06", "2025-11", "2025-12"],
        "written": ["2025-12"],
    }
    land_daily_file(tmp_path, 2, LATE)
    run_and_check()


def test_incremental_upsert_and_feature_refresh_match_full_rebuild(
    spark, years, tmp_path, touched
):
    def run_refresh():
        refresh_features(spark, years, f"{tmp_path}/out")

    run_refresh()
    land_daily_file(tmp_path, 1, NEW)
    assert touched(run_refresh) == {
        "read": ["2024-06", "2025-12"],
        "written": ["2025-12"],
    }
    land_daily_file(tmp_path, 2, LATE)
    run_refresh()
    rebuild_sql = f"WITH given_air AS ({load_sql_definition('upsert_daily_files')}) FROM ({load_sql_definition('current_features')})"
    features_dir = get_serving_features_dir(
        f"{tmp_path}/out", load_scaler(spark, years)
    )
    assert_same_rows(
        Store(spark, f"{features_dir}/features").read(), run_sql(years, rebuild_sql)
    )


def test_stream_live_alerts_updates_incrementally(spark, tmp_path, touched):
    def run_and_check(*hours):
        write_landing_files(
            tmp_path,
            live_responses=[
                (
                    hour,
                    "A",
                    timestamp_at_hour(hour),
                    200,
                    make_live_body(timestamp_at_hour(hour), 120),
                )
                for hour in hours
            ],
        )
        alerts_df = stream_live_alerts(spark, str(tmp_path), f"{tmp_path}/out")
        assert_same_rows(
            alerts_df, run_sql_definition(str(tmp_path), "stream_live_alerts")
        )

    run_and_check(-9000, -8994, -4000, *range(-50, 100, 3))
    assert touched(lambda: run_and_check(100))["written"] == ["2025-12"]
    assert touched(lambda: run_and_check(-8997))["written"] == ["2024-11"]


def test_ledger_preserves_issued_forecasts_and_verifies_against_actuals(
    spark, years, tmp_path
):
    deliveries = [
        None,
        (NEW, ["甲"], 70),
        (LATE, DAY_OFFSETS_BY_CITY, 10),
        (0, [], 0),
        (NEW, DAY_OFFSETS_BY_CITY, 80),
        (NEW + 2, ["甲"], 90),
    ]
    expected = []
    for run_no, delivery in enumerate(deliveries):
        if delivery:
            land_daily_file(tmp_path, run_no, *delivery)
        for city, _, forecast_date, predicted, forecast in reference_forecasts(years):
            verification = (
                (1, 80, predicted - 80)
                if forecast_date == day(NEW)
                else (None, None, None)
            )
            run_date = date(2025, 12, 1 + run_no) if run_no else None
            expected.append(
                (
                    run_no,
                    city,
                    run_date,
                    forecast_date,
                    predicted,
                    forecast,
                    *verification,
                )
            )
    assert_rows_match(nightly_forecast_ledger(spark, years), expected)

    output_dir = f"{tmp_path}/out"
    partial_ledger_pdf = nightly_forecast_ledger(
        spark, years, output_dir, date(2025, 12, 3)
    ).toPandas()
    assert (
        partial_ledger_pdf.run_no.max() == 2
        and partial_ledger_pdf.actual.dropna().tolist() == [70]
    )
    files_before = list_parquet_files(f"{output_dir}/forecast_ledger")
    assert_rows_match(nightly_forecast_ledger(spark, years, output_dir), expected)
    files_after = list_parquet_files(f"{output_dir}/forecast_ledger")
    assert get_partition_dirs(files_before & files_after) == ["run_no=1", "run_no=2"]
    nightly_forecast_ledger(spark, years, output_dir)
    assert list_parquet_files(f"{output_dir}/forecast_ledger") == files_after


def test_nightly_run_parses_only_new_and_late_deliveries(
    spark, years, tmp_path, monkeypatch, stop_at_commit
):
    def run_ledger():
        ledger_df = nightly_forecast_ledger(spark, years, f"{tmp_path}/out")
        return collect_sorted_tuples(
            ledger_df.where("city = '甲' AND run_no = 0"), "verified_run", "actual"
        )

    def spy_validator(files_df):
        parsed_file_ids.append(
            [file_id for (file_id,) in collect_sorted_tuples(files_df, "file_id")]
        )
        return original_validator(files_df)

    parsed_file_ids = []
    original_validator = ledger.judge_daily_files
    monkeypatch.setattr(ledger, "judge_daily_files", spy_validator)
    land_daily_file(tmp_path, 1, LATE)
    run_ledger()
    land_daily_file(tmp_path, 2, NEW + 5)
    assert run_ledger() == [(None, None)]

    write_landing_files(
        tmp_path,
        daily_files=[
            (9, timestamp_at_hour(49), f"{HEADER}\n甲,{day(NEW)},1,1,1,1,1,1,61")
        ],
    )
    land_daily_file(tmp_path, 3, NEW + 6)
    stop_at_commit("forecast_ledger")
    with pytest.raises(InterruptedError):
        run_ledger()
    assert run_ledger() == [(3, 61)]
    assert parsed_file_ids == [[0, 1], [2], [2, 3, 9], []]


@pytest.mark.parametrize(
    "name", ["stream_daily_aqi", "stream_rolling_aqi", "stream_day_close"]
)
def test_rows_written_per_batch_do_not_grow_during_the_day(
    spark, tmp_path, monkeypatch, name
):
    def run_and_count_written(*hours):
        readings = [
            (
                f"城{i % 5}",
                i,
                timestamp_at_hour(hour),
                timestamp_at_hour(hour + 1),
                *[9.0] * 6,
            )
            for i in range(100)
            for hour in hours
        ]
        files_before = list_parquet_files(output_dir)
        result_df = JOBS[name](
            spark,
            write_landing_files(tmp_path, hourly_readings=readings),
            str(output_dir),
        )
        assert_same_rows(result_df, run_sql_definition(str(tmp_path), name))
        return sum(
            pq.read_metadata(output_dir / file).num_rows
            for file in list_parquet_files(output_dir) - files_before
        )

    output_dir = tmp_path / "out"
    monkeypatch.setattr(journal, "COMPACT_EVERY", 4)
    _ = run_and_count_written(*range(-72, 7))
    early_count = run_and_count_written(7)
    _ = run_and_count_written(*range(8, 22))
    late_count = run_and_count_written(22)
    assert late_count <= 1.1 * early_count < 200
    run_and_count_written(23)
    assert (
        len(list_parquet_files(output_dir / name / "readings/part_day=2025-12-01")) == 1
    )


def test_last_ledger_run_includes_all_sample_files(spark, sample_dir):
    landing_dates = {
        landed_at.date()
        for landed_at in pq.read_table(f"{sample_dir}/daily_files.parquet")[
            "landed_at"
        ].to_pylist()
    }
    last_run_df = (
        nightly_forecast_ledger(spark, sample_dir)
        .where(f"run_no = {len(landing_dates)}")
        .drop("run_no")
    )
    expected = [
        (city, max(landing_dates), *rest, None, None, None)
        for city, _, *rest in reference_forecasts(sample_dir)
    ]
    assert_rows_match(last_run_df, expected)
