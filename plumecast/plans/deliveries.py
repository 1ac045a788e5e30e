"""Jobs that upsert delivered files into the daily table and serve per-city history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from plumecast.columns import AIR_QUALITY_COLUMNS, DAY_KEY
from plumecast.operators.series import (
    distinct_days,
    deduplicate_by_city,
    filter_by_period,
)
from plumecast.operators.versions import (
    delivered_lines_to_versions,
    stored_days_to_versions,
    settle_deliveries,
)
from plumecast.periods import HISTORY, Period
from plumecast.plans.ingest import overwrite_city_series
from plumecast.plans.inputs import air_days
from plumecast.session import (
    cached,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
    ensure_min_parallelism,
)
from plumecast.sources.daily_files import judge_daily_files, quarantine_lines
from plumecast.sources.daily_stores import (
    SeriesStore,
    open_city_store,
    open_month_store,
    read_city_rows,
)
from plumecast.sources.exports import write_table
from plumecast.sources.layouts import daily_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table, size_tasks_for_tables
from plumecast.sources.verdicts import filter_accepted


def read_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each line of the delivered CSV files against the schema, and quarantine invalid lines with a reason."""
    output_path = resolve_output_dir(spark, output_dir)
    files_df = read_table(spark, data_dir, "daily_files")
    validated_df = write_table(
        judge_daily_files(ensure_min_parallelism(files_df)),
        f"{output_path}/daily_lines",
    ).read()
    quarantine_lines(validated_df, output_path)
    return validated_df.drop("landed_at", "line")


def open_merged_store(spark: SparkSession, data_dir: str, output_dir: str) -> Store:
    """Open the daily table that deliveries are merged into, initializing it from ``daily_air`` on first use."""
    store = SeriesStore(spark, f"{output_dir}/merged_daily_air")
    if not store.exists:
        with size_tasks_for_tables(spark, data_dir, "daily_air"):
            store.replace(
                stored_days_to_versions(
                    distinct_days(
                        deduplicate_by_city(read_table(spark, data_dir, "daily_air"))
                    )
                )
            )
    return open_month_store(spark, store.path)


def applied_files(spark: SparkSession, output_dir: str) -> Store:
    """Open the table that tracks merged files and the ``months`` partitions that each one covers."""
    return Store(spark, f"{output_dir}/applied_files", daily_layout("landed_at"))


def filter_by_source_files(daily_store: Store, files_df: DataFrame) -> DataFrame:
    """Return the rows of the merged daily table that came from the applied files in ``files_df``."""
    months = [
        month for (month,) in files_df.select(explode("months")).distinct().collect()
    ]
    return (
        daily_store.read(col("part_month").isin(months))
        .filter("file_id IS NOT NULL")
        .join(files_df, "file_id", "left_semi")
    )


def merge_new_files(spark: SparkSession, data_dir: str, output_dir: str) -> Store:
    """Merge unapplied files into the daily table, rewriting only the affected month partitions.

    Files are marked as applied only after the table is committed. If the job fails in between, the next run applies
    them again. This is idempotent because each row records the delivery it came from.
    """
    applied_files_store = applied_files(spark, output_dir)
    files_df = ensure_min_parallelism(read_table(spark, data_dir, "daily_files"))
    if applied_files_store.exists:
        files_df = files_df.join(applied_files_store.read(), "file_id", "left_anti")
    with size_tasks_for_tables(spark, data_dir, "daily_air", "daily_files"), cached(
        judge_daily_files(files_df)
    ) as validated_df:
        store, _ = run_concurrently(
            spark,
            lambda: open_merged_store(spark, data_dir, output_dir),
            lambda: quarantine_lines(validated_df, output_dir),
        )
        SeriesStore(spark, store.path).merge(
            delivered_lines_to_versions(filter_accepted(validated_df)),
            DAY_KEY,
            settle_deliveries,
        )
        file_months_df = (
            store.layout.label(filter_accepted(validated_df))
            .groupBy("file_id")
            .agg(expr("collect_set(part_month) months"))
        )
        applied_files_store.upsert(
            files_df.select("file_id", "landed_at").join(
                file_months_df, "file_id", "left"
            ),
            ["file_id"],
        )
    return store


def upsert_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and revised records into the daily table, and return each row with its origin."""
    origin_expr = "CASE WHEN file_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS origin"
    store = merge_new_files(spark, data_dir, resolve_output_dir(spark, output_dir))
    return store.read().selectExpr(
        *DAY_KEY, *AIR_QUALITY_COLUMNS, origin_expr, "file_id"
    )


def export_city_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: list[str] | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Write all daily history by city, newest first, and return ``period`` for ``cities`` (default: featured cities)."""
    store = open_city_store(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/city_history",
        newest_first=True,
    )
    overwrite_city_series(air_days(spark, data_dir), store)
    if cities is None:
        selected_cities_df = read_table(spark, data_dir, "cities").filter("featured")
    else:
        selected_cities_df = create_local_df(
            spark, [(city,) for city in cities], "city string"
        )
    return filter_by_period(read_city_rows(store, selected_cities_df), period)
