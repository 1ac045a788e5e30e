"""Tests for the physical plan properties required to run at scale."""

import inspect
import re

import pytest

from plumecast.jobs import JOBS
from plumecast.operators.panel import get_candidate_tails
from plumecast.plans import forecast
from plumecast.sources.tables import SCHEMAS, read_table

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(job_name, mode="simple"):
        JOBS[job_name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain_job
    for key in conf_overrides:
        spark.conf.unset(key)


def find_unaggregated_shuffles(plan):
    """Return the input scans shuffled by key without prior aggregation. The cities table has no duplicates and is exempt."""
    stages = [
        stage
        for stage in plan.split("Exchange ")
        if stage.startswith("hash") and "FileScan" in stage
    ]
    operators_and_scans = [
        re.match(r"(?s)(.*?)FileScan([^\n]*)", stage).groups() for stage in stages
    ]
    unaggregated_scans = [
        scan for operators, scan in operators_and_scans if "Aggregate" not in operators
    ]
    return [
        scan
        for scan in unaggregated_scans
        if any(
            f"{table_name}.parquet" in scan
            for table_name in SCHEMAS.keys() - {"cities"}
        )
    ]


def test_detects_unaggregated_shuffle(spark, odd_dir, capsys):
    read_table(spark, odd_dir, "hourly_readings").repartition("city").explain()
    assert len(find_unaggregated_shuffles(capsys.readouterr().out)) == 1


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_large_inputs_are_preaggregated_and_never_cross_joined_or_broadcast(
    plan_of, monkeypatch, name
):
    monkeypatch.setattr("plumecast.operators.panel.MAX_BROADCAST_CITIES", -1)
    plan = plan_of(name)
    assert find_unaggregated_shuffles(plan) == []
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    # These two jobs broadcast an aggregate with one row per feature or band.
    assert ("BroadcastExchange" in plan) == (
        name in ("feature_drift", "forecast_intervals")
    )


def test_fill_lags_and_scoring_share_one_shuffle_and_one_sort(plan_of):
    downstream_plan, *upstream_plans = re.split(
        r"Exchange hashpartitioning\(city#\d+, \d+\)", plan_of("score_sequences")
    )
    assert (
        len(upstream_plans) == 1
        and downstream_plan.count("Sort [") == 1
        and "Exchange" not in downstream_plan
    )


@pytest.mark.parametrize("name", ["latest_window", "forecast_week_ahead"])
def test_serving_computes_lags_only_for_latest_rows(plan_of, name):
    downstream_plan, upstream_plan = plan_of(name).split("WindowGroupLimit", 1)
    assert "lag(" in downstream_plan and "Exchange" not in downstream_plan
    assert "lag(" not in upstream_plan and "collect_list" not in upstream_plan


def test_candidate_tails_are_limited_before_first_shuffle(spark, odd_dir, capsys):
    get_candidate_tails(
        read_table(spark, odd_dir, "daily_air"),
        read_table(spark, odd_dir, "daily_weather"),
        21,
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.rsplit("Exchange", 1)
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize("name", ["decode_hourly", "decode_weather"])
def test_overlapping_fetches_are_deduplicated_without_sorting_exploded_rows(
    plan_of, name
):
    exploded_plan, responses_plan = plan_of(name).split("Generate inline(arrays_zip")
    assert (
        "Sort" not in exploded_plan
        and "ObjectHashAggregate" not in exploded_plan
        and exploded_plan.count("Exchange") == 1
    )
    assert (
        "SortAggregate" not in responses_plan
        and responses_plan.count("from_json(") == 2
    )
    assert "rangepartitioning(fetched_at" in responses_plan and not re.search(
        r"Window|partitioning\(city", responses_plan
    )


def test_forecast_bundle_scans_daily_air_once(plan_of, monkeypatch):
    monkeypatch.setattr(forecast, "write_bundle", lambda bundle_df, _: bundle_df)
    plan = plan_of("forecast_next_day")
    assert plan.count("daily_air.parquet") == 1 and plan.count("Exchange") == 3


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("baseline_skill", "formatted")
    assert (
        "GreaterThanOrEqual(obs_date,2023-01-01), LessThanOrEqual(obs_date,2025-12-31)"
        in plan
    )
    assert "ReadSchema: struct<city:string,obs_date:date,aqi:int>" in plan


def test_filter_on_decoded_values_does_not_reparse_json(plan_of):
    assert plan_of("live_index_check").count("from_json(") == 2
