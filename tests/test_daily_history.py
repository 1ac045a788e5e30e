"""Tests for the consolidated daily history, as read by external tools that know only its path and format."""

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from plumecast.plans.publishing import publish_daily_history
from plumecast.plans.workbooks import read_workbooks
from plumecast.sources.daily_files import HEADER
from plumecast.sources.store import Store
from tests.building import (
    make_air_body,
    timestamp_at_hour,
    make_city_rows,
    collect_sorted_tuples,
    make_workbook,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def four_sources(tmp_path):
    """Write four sources, each with a different AQI and one more day than the previous source."""
    sheet = [
        ["日期", *HEADER.split(",")[2:]],
        *[[f"2025-12-0{day_of_month}", *[2] * 6, 20] for day_of_month in (1, 2)],
    ]
    return write_tables(
        tmp_path,
        cities=make_city_rows("甲"),
        daily_air=[("甲", timestamp_at_hour(0).date(), *[1.0] * 6, 5)] * 2,
        daily_files=[
            (
                1,
                timestamp_at_hour(0),
                f"{HEADER}\n甲,2025-12-01,,1,1,1,1,1,10\nbad line",
            )
        ],
        workbooks=[
            ("历史日数据_甲.xlsx", timestamp_at_hour(0), make_workbook(sheet)),
            ("notes.txt", timestamp_at_hour(0), b""),
        ],
        air_responses=[
            (
                1,
                "甲",
                timestamp_at_hour(0),
                200,
                make_air_body(timestamp_at_hour(0), 72, 35.0),
            ),
            (2, "甲", timestamp_at_hour(0), 500, None),
        ],
        hourly_readings=[
            (
                "甲",
                1,
                timestamp_at_hour(24 * day_offset),
                timestamp_at_hour(99),
                75.0,
                *[1.0] * 5,
            )
            for day_offset in range(4)
        ],
    )


def test_selects_entire_daily_record_from_highest_priority_source(
    spark, four_sources, tmp_path
):
    def publish_and_collect(*args):
        history_df = publish_daily_history(
            spark, four_sources, f"{tmp_path}/out", *args
        )
        assert_same_rows(
            pq.read_table(tmp_path / "out/published/daily_history"), history_df
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                history_df,
                "obs_date",
                "source",
                "pm25",
                "aqi",
                "source_count",
                "aqi_range",
            )
        ]

    expected = [
        ("stored", None, 10, 4, 90),
        ("workbook", 2, 20, 3, 80),
        ("response", 35, 50, 2, 50),
    ]
    assert (
        publish_and_collect()
        == publish_and_collect()
        == [*expected, ("station", 75, 100, 1, 0)]
    )
    assert publish_and_collect(("response", "stored")) == [
        ("response", 35, 50, 2, 40),
        *[("response", 35, 50, 1, 0)] * 2,
    ]
    for table in ("daily_files", "workbooks", "air_responses"):
        assert Store(spark, f"{tmp_path}/out/quarantine/{table}").read().count() == 1


def test_interrupted_publish_leaves_previous_version_readable(
    spark, four_sources, tmp_path, stop_at_commit
):
    stop_at_commit("daily_history", 2)
    with pytest.raises(InterruptedError):
        publish_daily_history(spark, four_sources, f"{tmp_path}/out")
    assert pq.read_table(tmp_path / "out/published/daily_history")[
        "aqi"
    ].to_pylist() == [5]


def test_rejects_unknown_source(spark, four_sources):
    with pytest.raises(ValueError, match="stored, workbook, response, station"):
        publish_daily_history(spark, four_sources, sources=("satellite",))
