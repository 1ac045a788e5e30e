"""Tests for joining and updating full time series in a single shuffle."""

from plumecast.columns import DAY_KEY
from plumecast.operators.panel import build_panel, build_full_panel
from plumecast.operators.versions import get_latest_records
from plumecast.session import create_local_df
from plumecast.sources.daily_stores import SeriesStore
from plumecast.sources.tables import read_table
from tests.building import day, collect_sorted_tuples
from tests.comparing import assert_same_rows
from tests.test_query_plans import find_unaggregated_shuffles


def test_full_panel_uses_one_shuffle_after_partial_aggregation(spark, odd_dir, capsys):
    air_df, weather_df = (
        read_table(spark, odd_dir, name) for name in ("daily_air", "daily_weather")
    )
    build_full_panel(air_df, weather_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and find_unaggregated_shuffles(plan) == []
    assert_same_rows(
        build_full_panel(air_df, weather_df), build_panel(air_df, weather_df)
    )


def test_upsert_and_merge_leave_other_keys_unchanged(spark, tmp_path):
    def make_daily_df(*rows):
        dated_rows = [(city, day(offset), aqi) for city, offset, aqi in rows]
        return create_local_df(spark, dated_rows, "city string, obs_date date, aqi int")

    store = SeriesStore(spark, f"{tmp_path}/days").upsert(
        make_daily_df(("甲", 0, 1), ("甲", 40, 2), ("乙", 0, 3)), DAY_KEY
    )
    store.upsert(make_daily_df(("甲", 0, 4), ("甲", 1, 5)), DAY_KEY)
    store.merge(
        make_daily_df(("甲", 0, 0), ("乙", 0, 6), ("乙", 0, 7)),
        DAY_KEY,
        lambda df: get_latest_records(df, DAY_KEY, ["aqi"]),
    )
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
        make_daily_df(("甲", 0, 4), ("甲", 1, 5), ("甲", 40, 2), ("乙", 0, 7))
    )
