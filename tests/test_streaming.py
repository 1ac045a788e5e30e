"""Test that streaming jobs match batch results regardless of row order, batching, duplicates and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumecast.definitions import has_definition, load_sql_definition
from plumecast.jobs import JOBS
from plumecast.sources.store import Store
from plumecast.sources.tables import SCHEMAS
from plumecast.streaming import live
from plumecast.streaming.live import stream_live_alerts, stream_live_snapshot
from plumecast.streaming.readings import stream_day_close
from plumecast.streaming.runner import TriggerConfig
from tests.building import (
    copy_tables,
    timestamp_at_hour,
    write_landing_files,
    make_city_rows,
    make_live_body,
    make_location_body,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql_definition, run_sql

# Job name -> (result store, streaming source tables).
STREAMING_JOBS = {
    "stream_live_snapshot": ("snapshot", ["live_responses"]),
    "stream_live_alerts": ("alerts", ["live_responses"]),
    "stream_live_envelope": ("envelope", ["live_responses"]),
    "stream_feed_health": ("hours", ["live_responses"]),
    "stream_air_ingest": ("days", ["air_responses"]),
    "stream_daily_aqi": ("days", ["hourly_readings"]),
    "stream_day_close": ("days", ["hourly_readings"]),
    "stream_rolling_aqi": ("windows", ["hourly_readings"]),
    "stream_panel": ("panel", ["daily_air", "daily_weather"]),
    "stream_forecasts": ("forecasts", ["daily_files"]),
}
# Jobs that quarantine rejected input: job name -> (SQL definition of the validation results, columns to compare).
QUARANTINE_STREAMS = {
    "stream_live_snapshot": ("live_verdicts", "response_id, body, verdict"),
    "stream_air_ingest": ("air_verdicts", "response_id, body, verdict"),
    "stream_forecasts": ("read_daily_files", "file_id, line_no, verdict"),
}


def copy_static_tables(source_dir, target_dir, streaming_tables):
    for table in streaming_tables:
        (target_dir / f"{table}.parquet").mkdir(parents=True)
    return copy_tables(source_dir, target_dir, *SCHEMAS.keys() - set(streaming_tables))


def land_batch(source_dir, target_dir, streaming_tables, batch_index):
    """Write one of three random, overlapping batches of each table. The last is small and touches few partitions."""
    for table in streaming_tables:
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        indices = np.random.default_rng(0).permutation(len(rows))
        batches = [
            indices[: len(rows) // 2],
            indices[len(rows) // 3 : -2],
            indices[[0, -2, -1]],
        ]
        pq.write_table(
            rows.take(batches[batch_index]),
            Path(target_dir, f"{table}.parquet", f"{batch_index}.parquet"),
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_restarts_and_duplicates(
    spark, odd_dir, tmp_path, stop_at_commit, name
):
    job, (result_store, streaming_tables), output_dir = (
        JOBS[name],
        STREAMING_JOBS[name],
        f"{tmp_path}/out",
    )
    data_dir = copy_static_tables(odd_dir, tmp_path / "in", streaming_tables)
    land_batch(odd_dir, data_dir, streaming_tables, 0)
    land_batch(odd_dir, data_dir, streaming_tables, 1)
    stop_at_commit(result_store, 2)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))
    land_batch(odd_dir, data_dir, streaming_tables, 2)
    result_df = job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))
    assert_same_rows(
        result_df,
        (
            run_sql_definition(odd_dir, name)
            if has_definition(name)
            else job(spark, odd_dir)
        ),
    )

    if name in QUARANTINE_STREAMS:
        definition_name, columns = QUARANTINE_STREAMS[name]
        expected_rejects = run_sql(
            odd_dir,
            f"SELECT {columns} FROM ({load_sql_definition(definition_name)}) WHERE verdict <> 'ok'",
        )
        assert expected_rejects.num_rows > 0
        assert_same_rows(
            Store(
                spark, f"{output_dir}/{name}/quarantine/{streaming_tables[0]}"
            ).read()[expected_rejects.column_names],
            expected_rejects,
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source(spark, odd_dir, tmp_path, name):
    result_df = JOBS[name](
        spark, copy_static_tables(odd_dir, tmp_path, STREAMING_JOBS[name][1])
    )
    assert result_df.isEmpty() != (name == "stream_forecasts")


def test_snapshot_stream_handles_empty_city_list(spark, odd_dir, tmp_path):
    copy_tables(odd_dir, tmp_path, "location_responses", "live_responses")
    assert stream_live_snapshot(spark, write_tables(tmp_path, cities=[])).isEmpty()


def test_snapshot_uses_one_query_parses_once_and_keeps_only_location_state(
    spark, tmp_path, monkeypatch
):
    def ingest_polls(*polls):
        rows = [
            (
                response_id,
                location,
                timestamp_at_hour(response_id),
                status,
                make_live_body(*observation),
            )
            for response_id, location, status, *observation in polls
        ]
        emitted.clear()
        return collect_sorted_tuples(
            stream_live_snapshot(
                spark,
                write_landing_files(tmp_path, live_responses=rows),
                f"{tmp_path}/out",
            ),
            "aqi",
        )

    def run_stream_spy(stream_df, process_batch, *args):
        def process_batch_spy(batch_df, batch_id):
            queries[:] = spark.streams.active
            emitted.extend(
                collect_sorted_tuples(batch_df.cache(), "response_id", "verdict")
            )
            process_batch(batch_df, batch_id)

        assert (
            stream_df._jdf.queryExecution()
            .analyzed()
            .toString()
            .count("from_json(StructField(code")
            == 1
        )
        original_run_stream(stream_df, process_batch_spy, *args)

    emitted = []
    queries = []
    original_run_stream = live.run_stream
    monkeypatch.setattr(live, "run_stream", run_stream_spy)
    write_tables(
        tmp_path,
        cities=make_city_rows("甲"),
        location_responses=[
            (1, "甲", timestamp_at_hour(0), 200, make_location_body("A"))
        ],
    )
    assert ingest_polls(
        *[(i, "A", 200, timestamp_at_hour(i % 7), i) for i in range(500)],
        (900, "B", 502, timestamp_at_hour(9), 1),
    ) == [(496,)]
    assert emitted == [(496, "ok"), (900, "http")]
    assert ingest_polls(
        (901, "A", 200, timestamp_at_hour(5), 1),
        (902, "A", 200, "NA", 1),
        (903, "A", 429, timestamp_at_hour(9), 1),
    ) == [(496,)]
    assert emitted == [(903, "http")]
    assert ingest_polls((904, "A", 200, "9000-01-01T00:00+08:00", 7)) == [(7,)]
    (query,) = queries
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]


def test_late_and_revised_responses_merge_split_and_retract_alerts(spark, tmp_path):
    def ingest_poll(poll_number, *observations):
        rows = [
            (
                poll_number * 100 + hour,
                "A",
                timestamp_at_hour(99 + poll_number),
                200,
                make_live_body(timestamp_at_hour(hour), aqi),
            )
            for hour, aqi in observations
        ]
        write_landing_files(tmp_path, live_responses=rows)
        return collect_sorted_tuples(
            stream_live_alerts(spark, str(tmp_path), f"{tmp_path}/out").drop(
                "location_id"
            )
        )

    assert ingest_poll(1, (21, 120), (27, 100)) == [
        (timestamp_at_hour(21), timestamp_at_hour(21), 1, 120),
        (timestamp_at_hour(27), timestamp_at_hour(27), 1, 100),
    ]
    assert ingest_poll(2, (24, 150), (25, 20)) == [
        (timestamp_at_hour(21), timestamp_at_hour(27), 3, 150)
    ]
    assert ingest_poll(3, (24, "NA"), (27, 99)) == [
        (timestamp_at_hour(21), timestamp_at_hour(21), 1, 120)
    ]
    assert ingest_poll(4, (21, 0)) == []


def test_reading_from_any_city_closes_days_at_their_deadline(spark, tmp_path):
    def ingest_reading(city, measured_hour, received_hour):
        write_landing_files(
            tmp_path,
            hourly_readings=[
                (
                    city,
                    ord(city),
                    timestamp_at_hour(measured_hour),
                    timestamp_at_hour(received_hour),
                    *[1.0] * 6,
                )
            ],
        )
        daily_df = stream_day_close(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted_tuples(
            daily_df, "city", "readings", "late_rows", "is_closed"
        )

    assert ingest_reading("a", 16, 29.9) == [("a", 1, 0, False)]
    assert ingest_reading("b", 29, 30) == [("a", 1, 0, True), ("b", 1, 0, False)]
    assert ingest_reading("a", 17, 18) == [("a", 2, 0, True), ("b", 1, 0, False)]


def test_long_running_stream_processes_new_files_until_stopped(
    spark, odd_dir, tmp_path
):
    data_dir = copy_static_tables(odd_dir, tmp_path / "in", ["live_responses"])
    output_dir = f"{tmp_path}/out"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_live_snapshot,
            spark,
            data_dir,
            output_dir,
            TriggerConfig(every="100 milliseconds"),
        )
        try:
            while not spark.streams.active and not future.done():
                time.sleep(0.1)
            staged_file = Path(
                copy_tables(odd_dir, tmp_path, "live_responses"),
                "live_responses.parquet",
            )
            staged_file.rename(f"{data_dir}/live_responses.parquet/0.parquet")
            for query in spark.streams.active:
                while not any(
                    progress.numInputRows for progress in query.recentProgress
                ):
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_sql_definition(odd_dir, "live_snapshot"))
