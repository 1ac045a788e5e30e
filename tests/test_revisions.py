"""Tests for detecting revisions between the first and latest fetches."""

from plumecast.plans.ingest import fetch_revisions
from tests.building import (
    make_air_body,
    timestamp_at_hour,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql_definition


def test_hour_is_revised_only_if_latest_fetch_differs_from_first(spark, tmp_path):
    def make_response(response_id, fetch_hour, pm25, status=200):
        return (
            response_id,
            "甲",
            timestamp_at_hour(fetch_hour),
            status,
            make_air_body(timestamp_at_hour(21), len(pm25), None, pm2_5=pm25),
        )

    first = make_response(9, 50, [35, 35, None, 75])
    intermediate = make_response(5, 51, [500, 500, 500])
    latest = make_response(6, 51, [35, 155, 155])
    failed = make_response(7, 52, [1, 1, 1, 1], status=500)
    revisions_df = fetch_revisions(
        spark,
        write_tables(
            tmp_path, air_responses=[latest, first, first, intermediate, failed]
        ),
    )
    revised_row, single_fetch_row = collect_sorted_tuples(revisions_df)
    assert revised_row == ("甲", timestamp_at_hour(0).date(), 3, 3, 2, 50, 150, 2)
    assert single_fetch_row == (
        "甲",
        timestamp_at_hour(24).date(),
        1,
        0,
        0,
        100,
        100,
        0,
    )


def test_latest_aqi_matches_ingested_aqi(spark, odd_dir):
    latest_aqi_df = fetch_revisions(spark, odd_dir).selectExpr(
        "city", "obs_date", "newest_aqi AS aqi"
    )
    assert_same_rows(
        latest_aqi_df,
        run_sql_definition(odd_dir, "fetched_air_days").select(latest_aqi_df.columns),
    )


def test_hourly_values_are_exploded_once_and_never_sorted(spark, odd_dir, capsys):
    fetch_revisions(spark, odd_dir).explain()
    exploded_plan, _ = capsys.readouterr().out.split("Generate inline(arrays_zip")
    assert "Sort" not in exploded_plan and "Join" not in exploded_plan


def test_fetch_revisions_returns_empty_without_responses(spark, tmp_path):
    assert fetch_revisions(spark, write_tables(tmp_path, air_responses=[])).isEmpty()
