"""Streaming jobs over the hourly station feed and the landed air responses."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumecast.columns import DAY_KEY, READING_KEY
from plumecast.operators.rollup import (
    finalize_daily_aqi,
    compute_daily_aqi,
    is_on_time,
    last_closed_day,
    compute_rolling_aqi,
)
from plumecast.operators.versions import (
    current_readings,
    distinct_versions,
    newest_hours_so_far,
)
from plumecast.session import (
    cached,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
    ensure_min_parallelism,
)
from plumecast.sources.layouts import daily_layout, monthly_bucket_layout
from plumecast.sources.responses import (
    extract_hourly_air,
    judge_responses,
    quarantine_responses,
)
from plumecast.sources.store import PartitionValues, Store
from plumecast.streaming.city_days import touched_days
from plumecast.streaming.journal import MergeOnReadStore
from plumecast.streaming.runner import TriggerConfig, read_landing_stream, run_stream


def _open_readings_store(spark: SparkSession, output_dir: str) -> MergeOnReadStore:
    return MergeOnReadStore(
        Store(spark, f"{output_dir}/readings", daily_layout("ts")), current_readings
    )


def stream_daily_aqi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each city's daily AQI as station readings, late rows and corrections arrive."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_daily_aqi"
    readings_store = _open_readings_store(spark, job_dir)
    result_store = Store(spark, f"{job_dir}/days", daily_layout("obs_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = readings_store.add(batch_df, batch_id)
        with touched_days(batch_df, result_store) as affected:
            result_store.upsert(
                affected.select(
                    compute_daily_aqi(
                        readings_store.current(partitions, affected.thin_out)
                    ),
                    "obs_date",
                ),
                DAY_KEY,
            )

    run_stream(
        read_landing_stream(spark, data_dir, "hourly_readings", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    closing_hour: int = 6,
) -> DataFrame:
    """Publish each city's daily AQI as of ``closing_hour`` the next morning, and route late rows to a separate table.

    Lateness depends only on a row's ``received_at``, never on the batch that reads it. A day is marked ``is_closed``
    once any row has been received at or after its deadline. A closed day never reopens, but on-time rows that are
    processed out of order are still included.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_day_close"
    on_time_store = _open_readings_store(spark, job_dir)
    late_store = Store(spark, f"{job_dir}/late_rows", daily_layout("ts"))
    result_store = Store(spark, f"{job_dir}/days", daily_layout("obs_date"))
    progress_store = Store(spark, f"{job_dir}/last_closed_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_partitions = run_concurrently(
            spark,
            lambda: on_time_store.add(
                batch_df.filter(is_on_time(closing_hour)), batch_id
            ),
            lambda: late_store.merge(
                batch_df.filter(~is_on_time(closing_hour)),
                READING_KEY,
                distinct_versions,
            ),
        )
        partitions = set().union(*written_partitions)
        prev_closed_day = (
            progress_store.read().first().day if progress_store.exists else date.min
        )
        new_closed_day = max(
            prev_closed_day,
            batch_df.agg(last_closed_day(closing_hour)).first()[0] or prev_closed_day,
        )
        with touched_days(batch_df, result_store) as affected:
            daily_df = finalize_daily_aqi(
                on_time_store.current(partitions, affected.thin_out),
                late_store.read(late_store.within(partitions)),
            )
            updates_df = affected.select(daily_df, "obs_date")
            if result_store.exists:
                closing_df = result_store.read(
                    f"part_day BETWEEN '{prev_closed_day}' AND '{new_closed_day}' AND NOT is_closed"
                )
                updates_df = updates_df.unionByName(
                    closing_df.drop("is_closed").join(
                        updates_df, list(DAY_KEY), "left_anti"
                    )
                )
            result_store.upsert(
                updates_df.withColumn(
                    "is_closed", expr(f"obs_date <= DATE '{new_closed_day}'")
                ),
                DAY_KEY,
            )
        if new_closed_day > prev_closed_day:
            progress_store.replace(
                create_local_df(spark, [(new_closed_day,)], "day date")
            )

    run_stream(
        read_landing_stream(spark, data_dir, "hourly_readings", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def _include_adjacent_days(
    partitions: Iterable[PartitionValues],
) -> set[PartitionValues]:
    return {
        (str(date.fromisoformat(day) + timedelta(offset)),)
        for (day,) in partitions
        for offset in (-1, 0, 1)
    }


def stream_rolling_aqi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each city's rolling AQI from the station feed, using 24-hour windows that slide every six hours."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_rolling_aqi"
    readings_store = _open_readings_store(spark, job_dir)
    result_store = Store(spark, f"{job_dir}/windows", daily_layout("window_end"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A reading belongs to windows that end on the same day or the next, and each window looks back one day.
        partitions = _include_adjacent_days(readings_store.add(batch_df, batch_id))
        with touched_days(batch_df, result_store) as affected:
            windows_df = compute_rolling_aqi(
                readings_store.current(partitions, affected.widened(1, 1).thin_out)
            )
            result_store.upsert(
                affected.widened(0, 1).select(windows_df, "window_end"),
                ["city", "window_end"],
            )

    run_stream(
        read_landing_stream(spark, data_dir, "hourly_readings", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def stream_air_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest air responses as they land, and upsert the affected days into the daily table."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_air_ingest"
    hourly_store = MergeOnReadStore(
        Store(spark, f"{job_dir}/hours", monthly_bucket_layout(spark, "ts"), ["city"]),
        newest_hours_so_far,
    )
    result_store = Store(
        spark, f"{job_dir}/days", monthly_bucket_layout(spark, "obs_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            judge_responses(ensure_min_parallelism(batch_df), "air")
        ) as validated_df:
            quarantine_responses(validated_df, "air", job_dir)
            partitions = hourly_store.add(extract_hourly_air(validated_df), batch_id)
            with touched_days(
                extract_hourly_air(validated_df), result_store
            ) as affected:
                daily_df = affected.select(
                    compute_daily_aqi(
                        hourly_store.current(partitions, affected.thin_out)
                    ),
                    "obs_date",
                )
                result_store.upsert(
                    daily_df.withColumnRenamed("readings", "hours"), DAY_KEY
                )

    run_stream(
        read_landing_stream(spark, data_dir, "air_responses", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()
