"""Streaming jobs that maintain the panel and the forecasts from daily data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumecast.columns import DAY_KEY, LOOK_BACK_ROWS, MEASUREMENT_COLUMNS
from plumecast.model.forecaster import CURRENT, load_model
from plumecast.model.forecasting import forecast_next_day
from plumecast.model.scoring import build_serving_inputs
from plumecast.operators.series import repartition_by_city, nullify_non_finite
from plumecast.operators.versions import delivered_lines_to_versions, settle_deliveries
from plumecast.plans.deliveries import open_merged_store
from plumecast.plans.rolling_panel import RollingPanel, get_earliest_change_dates
from plumecast.session import (
    cached,
    resolve_output_dir,
    run_concurrently,
    ensure_min_parallelism,
)
from plumecast.sources.daily_files import judge_daily_files, quarantine_lines
from plumecast.sources.daily_stores import read_days_since, open_month_store
from plumecast.sources.layouts import hash_bucket_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table
from plumecast.sources.verdicts import filter_accepted
from plumecast.streaming.runner import TriggerConfig, read_landing_stream, run_stream


def _merge_air_and_weather(rows: DataFrame) -> DataFrame:
    """Merge air and weather rows into one per city and day. Either may be missing; duplicates are assumed identical."""
    return rows.groupBy(*DAY_KEY).agg(
        *[expr(f"max({name}) AS {name}") for name in MEASUREMENT_COLUMNS]
    )


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the daily air and weather streams into the panel, correcting imputed values when late weather arrives.

    Air rows are published immediately. A new row can change the imputed values of later days, so its city is
    re-imputed from that date onward.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_panel"
    received_store = open_month_store(spark, f"{job_dir}/received")
    panel = RollingPanel(spark, f"{job_dir}/panel")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        received_store.merge(
            nullify_non_finite(batch_df), DAY_KEY, _merge_air_and_weather
        )
        if panel.exists:
            with cached(get_earliest_change_dates(batch_df)) as start_dates_df:
                panel.refill(
                    read_days_since(received_store, start_dates_df).filter(
                        "aqi IS NOT NULL"
                    ),
                    start_dates_df,
                )
        else:
            panel.rebuild(received_store.read().filter("aqi IS NOT NULL"))

    air_df, weather_df = (
        read_landing_stream(spark, data_dir, table, pace)
        for table in ("daily_air", "daily_weather")
    )
    run_stream(
        air_df.unionByName(weather_df, allowMissingColumns=True),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return panel.read()


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model: str = CURRENT,
) -> DataFrame:
    """Refresh a city's next-day forecast whenever a file with new or revised days lands.

    The daily data is seeded from ``daily_air``. The first batch forecasts every city, even those it does not contain.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_forecasts"
    forecaster, merged_store = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, model),
        lambda: open_merged_store(spark, data_dir, job_dir),
    )
    weather_df = read_table(spark, data_dir, "daily_weather")
    panel = RollingPanel(spark, f"{job_dir}/panel")
    result_store = Store(spark, f"{job_dir}/forecasts", hash_bucket_layout(spark))

    def refresh_forecasts(start_dates_df: DataFrame) -> None:
        panel.follow(merged_store, weather_df, start_dates_df)
        panel_df = (
            panel.with_lead_in(start_dates_df, forecaster.steps + LOOK_BACK_ROWS)
            if result_store.exists
            else panel.read()
        )
        forecasts_df = forecast_next_day(
            build_serving_inputs(repartition_by_city(panel_df), forecaster), forecaster
        )
        result_store.upsert(panel.day_counts().join(forecasts_df, "city"), ["city"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            judge_daily_files(ensure_min_parallelism(batch_df))
        ) as validated_df:
            versions_df = delivered_lines_to_versions(filter_accepted(validated_df))
            run_concurrently(
                spark,
                lambda: merged_store.merge(versions_df, DAY_KEY, settle_deliveries),
                lambda: quarantine_lines(validated_df, job_dir),
            )
            with cached(get_earliest_change_dates(versions_df)) as start_dates_df:
                refresh_forecasts(start_dates_df)

    run_stream(
        read_landing_stream(spark, data_dir, "daily_files", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()
