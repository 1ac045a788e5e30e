"""Tests for selecting the latest fetch per hour when fetches are skewed towards one city and span many tasks."""

import random

import pytest
from pyspark.sql.functions import shiftright

from plumecast.operators.versions import newest_hours_so_far, rank_fetches
from plumecast.plans.ingest import decode_hourly, read_validated_responses
from plumecast.sources.responses import extract_hourly_air
from tests.building import (
    make_air_body,
    timestamp_at_hour,
    collect_sorted_tuples,
    write_tables,
)

EXTREME_IDS = [-(2**63), 2**63 - 1]


@pytest.fixture(scope="module")
def fetches():
    """Return ``(fetched_at, response_id, city, entries)`` tuples with tied times and duplicate, unordered hours."""
    rng = random.Random(7)

    def make_fetch(response_id):
        entries = [
            (
                timestamp_at_hour(rng.randrange(300)),
                rng.choice([None, *map(float, range(9))]),
            )
            for _ in range(12)
        ]
        entries += [(ts, rng.choice([None, 99.0])) for ts, _ in rng.sample(entries, 3)]
        return (
            timestamp_at_hour(rng.randrange(5)),
            response_id,
            rng.choice("AAAAAABC"),
            rng.sample(entries, rng.randint(1, 15)),
        )

    return [
        make_fetch(response_id) for response_id in [*EXTREME_IDS, *range(-200, 200)]
    ]


@pytest.fixture(scope="module")
def landed_dir(fetches, tmp_path_factory):
    def make_response_row(fetched_at, response_id, city, entries):
        times = [f"{ts:%Y-%m-%dT%H:%M}" for ts, _ in entries]
        values = [value for _, value in entries]
        return (
            response_id,
            city,
            fetched_at,
            200,
            make_air_body(timestamp_at_hour(0), len(entries), time=times, pm2_5=values),
        )

    rows = [make_response_row(*fetch) for fetch in fetches]
    return write_tables(
        tmp_path_factory.mktemp("fetches"), air_responses=rows + rows[:1] * 200
    )


@pytest.fixture(scope="module")
def winners(fetches):
    latest_by_key = {}
    for _, response_id, city, entries in sorted(fetches):
        latest_by_key |= {(city, ts): (value, response_id) for ts, value in entries}
    return [(*key, *latest_by_key[key]) for key in sorted(latest_by_key)]


def test_deduplication_keeps_last_entry_of_latest_fetch(
    spark, landed_dir, winners, uncoalesced
):
    assert (
        collect_sorted_tuples(
            decode_hourly(spark, landed_dir), "city", "ts", "pm25", "response_id"
        )
        == winners
    )


def test_streaming_deduplication_matches_batch(spark, landed_dir, winners):
    hourly_df = newest_hours_so_far(
        extract_hourly_air(read_validated_responses(spark, landed_dir, "air"))
    )
    assert (
        collect_sorted_tuples(hourly_df, "city", "ts", "pm25", "response_id") == winners
    )


def test_fetches_with_same_city_and_timestamp_are_ranked_in_order_across_tasks(
    spark, uncoalesced
):
    num_rows = 20_000
    constant_columns = ["'A' AS city", "TIMESTAMP_NTZ '2026-01-01' AS fetched_at"]
    ranked_df = rank_fetches(
        spark.range(num_rows).selectExpr("id AS response_id", *constant_columns)
    )
    rows = collect_sorted_tuples(
        ranked_df.withColumn("task", shiftright("fetch_rank", 33)),
        "fetch_rank",
        "response_id",
        "task",
    )
    _, response_ids, task_ids = zip(*rows, strict=True)
    assert list(response_ids) == list(range(num_rows))
    assert max(map(task_ids.count, set(task_ids))) < 0.4 * num_rows
