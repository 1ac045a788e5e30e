"""Publish releases for downstream tools at fixed paths under ``<output>/published``, keeping only the latest.

``panel`` is a directory of UTF-8 CSV files with a header. ``forecasts`` is a directory of text files with one JSON
object ``{city: forecast}`` per line. ``daily_history`` is a directory of Parquet files, range-partitioned by city.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumecast.columns import DAY_KEY, WEATHER_COLUMNS
from plumecast.model.forecaster import CURRENT, Forecaster, load_model
from plumecast.model.forecasting import forecast_next_day
from plumecast.model.scoring import build_serving_inputs
from plumecast.operators.panel import build_full_panel
from plumecast.operators.series import sort_series_for_write
from plumecast.operators.versions import merge_by_source_priority
from plumecast.plans.deliveries import merge_new_files, upsert_daily_files
from plumecast.plans.ingest import ingest_air_history
from plumecast.plans.inputs import air_days
from plumecast.plans.readings import rollup_daily_aqi
from plumecast.plans.workbooks import read_workbooks
from plumecast.session import (
    cached,
    get_key_partition_count,
    resolve_output_dir,
    run_concurrently,
    get_task_count,
)
from plumecast.sources.exports import (
    Export,
    build_json_map_export,
    publish_tables,
    write_table,
)
from plumecast.sources.store import Store
from plumecast.sources.tables import (
    SCHEMAS,
    read_csv_table,
    read_table,
    size_tasks_for_tables,
)

PANEL_SCHEMA = ", ".join(
    [SCHEMAS["daily_air"], *(f"{name} double" for name in WEATHER_COLUMNS)]
)

# Source jobs for the daily history, in default priority order.
DAILY_SOURCES = {
    "stored": upsert_daily_files,
    "workbook": read_workbooks,
    "response": ingest_air_history,
    "station": lambda spark, data_dir, _: rollup_daily_aqi(spark, data_dir),
}
_SOURCE_TABLES = (
    "daily_air",
    "daily_files",
    "workbooks",
    "air_responses",
    "hourly_readings",
)


def publish_release(
    air_df: DataFrame, weather_df: DataFrame, model: Forecaster, release_dir: str
) -> None:
    """Overwrite ``panel`` and ``forecasts`` in ``release_dir``. If computing either fails, neither is changed."""
    with cached(build_full_panel(air_df, weather_df)) as panel_df:
        forecast_export = build_json_map_export(
            forecast_next_day(build_serving_inputs(panel_df, model), model),
            "city",
            "forecast",
        )
        publish_tables(
            air_df.sparkSession,
            release_dir,
            {
                "panel": Export(sort_series_for_write(panel_df), "csv"),
                "forecasts": forecast_export,
            },
        )


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read the published panel with each city's ``forecast`` by path and format only, as an external tool would."""
    forecasts_df = spark.read.text(f"{release_dir}/forecasts").selectExpr(
        "explode(from_json(value, 'map<string, int>')) AS (city, forecast)"
    )
    return read_csv_table(spark, f"{release_dir}/panel", PANEL_SCHEMA).join(
        forecasts_df, "city", "left"
    )


def publish_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT,
) -> DataFrame:
    """Merge the delivered files, publish the panel and forecasts at fixed paths, and return the published data.

    If nothing has been published yet, an initial release of only the stored days is published first, so that readers
    do not have to wait for the merge.
    """
    output_root = resolve_output_dir(spark, output_dir)
    forecaster = load_model(spark, data_dir, model)
    release_dir = f"{output_root}/published"
    weather_df = read_table(spark, data_dir, "daily_weather")
    with size_tasks_for_tables(
        spark, data_dir, "daily_air", "daily_weather", "daily_files"
    ):
        if not Store(spark, f"{release_dir}/panel").exists:
            publish_release(
                read_table(spark, data_dir, "daily_air"),
                weather_df,
                forecaster,
                release_dir,
            )
        publish_release(
            merge_new_files(spark, data_dir, output_root).read(),
            weather_df,
            forecaster,
            release_dir,
        )
    return read_release(spark, release_dir)


def publish_history(sources: Mapping[str, DataFrame], path: str) -> None:
    """Overwrite the daily history, clustered by city so that any reader can skip files and row groups by statistics."""
    daily_df = merge_by_source_priority(sources)
    num_partitions = max(
        get_key_partition_count(daily_df.sparkSession),
        get_task_count(daily_df.sparkSession),
    )
    write_table(
        daily_df.repartitionByRange(num_partitions, "city").sortWithinPartitions(
            *DAY_KEY
        ),
        path,
    )


def publish_daily_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: tuple[str, ...] = tuple(DAILY_SOURCES),
) -> DataFrame:
    """Consolidate stored days, workbooks, responses and station readings into one history that any tool can read.

    Each daily record is taken entirely from the first of ``sources`` that contains it, and includes the source count
    and the AQI spread across sources. If nothing has been published yet, an initial release of only ``daily_air`` is
    published first, so that readers do not have to wait for the rest. Returns the history read back as plain Parquet.
    """
    if not sources or not set(sources) <= DAILY_SOURCES.keys():
        raise ValueError(f"expected some of the sources {', '.join(DAILY_SOURCES)}")
    output_root = resolve_output_dir(spark, output_dir)
    source_names = dict.fromkeys(sources)
    path = f"{output_root}/published/daily_history"

    def publish_initial_release() -> None:
        if "stored" in source_names and not Store(spark, path).exists:
            publish_history({"stored": air_days(spark, data_dir)}, path)

    jobs = [
        partial(DAILY_SOURCES[name], spark, data_dir, output_root)
        for name in source_names
    ]
    with size_tasks_for_tables(spark, data_dir, *_SOURCE_TABLES):
        _, *source_dfs = run_concurrently(spark, publish_initial_release, *jobs)
        publish_history(dict(zip(source_names, source_dfs, strict=True)), path)
    return spark.read.parquet(path)
