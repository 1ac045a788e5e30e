"""Jobs that ingest raw air quality and weather responses into daily tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from plumecast.columns import DAY_KEY, HOURLY_POLLUTANTS, WEATHER_COLUMNS
from plumecast.operators.quality import find_missing_date_ranges
from plumecast.operators.revisions import compute_daily_revisions
from plumecast.operators.rollup import compute_daily_aqi
from plumecast.operators.series import (
    MAX_BROADCAST_CITIES,
    add_series_row_number,
    find_pending_cities,
    filter_by_cities,
    filter_by_period,
    union_all,
)
from plumecast.operators.versions import (
    get_latest_daily_records,
    get_latest_hourly_records,
    rank_fetches,
)
from plumecast.periods import AIR_COVERAGE, HISTORY, HOLDOUT, WEATHER_COVERAGE, Period
from plumecast.session import (
    cached,
    materialize_table,
    resolve_output_dir,
    run_concurrently,
    ensure_min_parallelism,
)
from plumecast.sources.daily_stores import open_city_store
from plumecast.sources.exports import write_csv_table, write_table
from plumecast.sources.responses import (
    REQUEST_KEYS,
    extract_hourly_air,
    extract_daily_weather,
    judge_responses,
    quarantine_responses,
)
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table
from plumecast.sources.verdicts import filter_accepted, filter_rejected
from plumecast.sources.workbooks import extract_workbook_city

log = logging.getLogger(__name__)

CITIES_PER_COMMIT = 1_000_000
# Each batch of an incremental ingest rescans the responses, so very large ingests use larger batches instead of more.
MAX_WAVES = 8


def read_validated_responses(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    """Read a source's raw responses and add a validation verdict to each."""
    return judge_responses(
        ensure_min_parallelism(read_table(spark, data_dir, f"{source}_responses")),
        source,
    )


def _read_ranked_responses(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    accepted = filter_accepted(read_validated_responses(spark, data_dir, source))
    return rank_fetches(accepted, read_table(spark, data_dir, f"{source}_responses"))


@contextmanager
def screened(
    spark: SparkSession, data_dir: str, source: str, output_dir: str
) -> Iterator[DataFrame]:
    """Quarantine a source's rejected responses, then yield all responses with verdicts, cached to avoid reparsing."""
    with cached(read_validated_responses(spark, data_dir, source)) as validated:
        quarantine_responses(validated, source, output_dir)
        yield validated


def validate_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every raw response and quarantine the rejected ones with their bodies."""
    output_root = resolve_output_dir(spark, output_dir)

    def validate_source(source: str) -> DataFrame:
        with cached(
            read_validated_responses(spark, data_dir, source).drop("payload")
        ) as validated:
            quarantine_responses(validated, source, output_root)
            verdicts = validated.select(
                lit(source).alias("source"), "response_id", "verdict"
            ).distinct()
            return write_table(
                verdicts, f"{output_root}/verdicts/{source}_responses"
            ).read()

    return union_all(
        run_concurrently(
            spark, *[partial(validate_source, source) for source in REQUEST_KEYS]
        )
    )


def decode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted air quality responses into one row per city and hour, keeping the latest fetch."""
    hourly_air = get_latest_hourly_records(
        extract_hourly_air(_read_ranked_responses(spark, data_dir, "air"))
    )
    return hourly_air.select("city", "ts", *HOURLY_POLLUTANTS, "response_id")


def fetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hours later fetches revised per city and day, and the resulting change in AQI and band."""
    return compute_daily_revisions(
        extract_hourly_air(_read_ranked_responses(spark, data_dir, "air"))
    )


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted weather responses into one row per city and day, keeping the latest fetch."""
    daily_weather = get_latest_daily_records(
        extract_daily_weather(_read_ranked_responses(spark, data_dir, "weather"))
    )
    return daily_weather.select(*DAY_KEY, *WEATHER_COLUMNS, "response_id")


def _build_daily_rows(
    validated: DataFrame, period: Period, store_imputed: bool = False
) -> DataFrame:
    hourly_air = get_latest_hourly_records(
        filter_by_period(
            extract_hourly_air(rank_fetches(filter_accepted(validated))),
            period,
            "date(ts)",
        )
    )
    return compute_daily_aqi(hourly_air, store_imputed).drop("readings")


def open_history_store(spark: SparkSession, output_dir: str) -> Store:
    """Open the store of daily air quality history by city, sorted by date descending."""
    return open_city_store(spark, f"{output_dir}/daily_air", newest_first=True)


def overwrite_city_series(daily_air: DataFrame, store: Store) -> Store:
    """Overwrite the series of each city in ``daily_air``, numbered by ``file_row``. Other cities are unchanged."""
    return store.upsert(
        add_series_row_number(daily_air, "file_row", newest_first=True), ["city"]
    )


def overwrite_period(daily_air: DataFrame, store: Store, period: Period) -> Store:
    """Overwrite the rows within ``period`` for each city in ``daily_air``, and renumber that city's full series."""

    def replace_and_renumber(df: DataFrame) -> DataFrame:
        return add_series_row_number(
            df.filter(col("file_row").isNull() | ~period.holds()),
            "file_row",
            newest_first=True,
        )

    store.merge(
        daily_air.withColumn("file_row", lit(None).cast("int")),
        ["city"],
        replace_and_renumber,
    )
    return store


def ingest_air_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Aggregate raw hourly responses into each listed city's stored daily history, including AQI.

    Only rows within ``period`` are overwritten and returned; stored rows from other periods are preserved.
    """
    output_root = resolve_output_dir(spark, output_dir)
    cities = read_table(spark, data_dir, "cities")
    with screened(spark, data_dir, "air", output_root) as validated:
        store = overwrite_period(
            filter_by_cities(_build_daily_rows(validated, period), cities),
            open_history_store(spark, output_root),
            period,
        )
    return filter_by_period(store.read(), period)


def ingest_new_cities(
    responses: DataFrame,
    cities: DataFrame,
    output_dir: str,
    period: Period,
    cities_per_commit: int = CITIES_PER_COMMIT,
) -> Store:
    """Ingest the history of any ``cities`` that are not yet in the store.

    Cities are committed in batches of about ``cities_per_commit``, each covering a disjoint set of buckets. An
    interruption loses only the current batch, whose cities remain pending.

    Only responses for pending cities are stored or quarantined. If the pending list is small enough to broadcast,
    other responses are dropped before parsing. Shuffling bodies by city instead would cause skew for large cities.
    """
    store = open_history_store(responses.sparkSession, output_dir)
    responses = ensure_min_parallelism(responses)
    # Materialize the pending list so that it does not change as batches are committed.
    pending_cities = materialize_table(
        find_pending_cities(cities, store.read())
        if store.exists
        else cities.select("city")
    )
    bucket = expr(store.layout.columns["bucket"])
    bucket_sizes = sorted(pending_cities.groupBy(bucket).count().collect())
    num_pending = sum(size for _, size in bucket_sizes)
    if num_pending <= MAX_BROADCAST_CITIES:
        responses = filter_by_cities(responses, broadcast(pending_cities))
    num_batches = max(
        1, min(MAX_WAVES, len(bucket_sizes), math.ceil(num_pending / cities_per_commit))
    )
    for batch_idx in range(num_batches):
        in_batch = bucket.isin(
            [bucket_id for bucket_id, _ in bucket_sizes[batch_idx::num_batches]]
        )
        with cached(judge_responses(responses.filter(in_batch), "air")) as validated:
            quarantine_responses(
                filter_by_cities(filter_rejected(validated), pending_cities),
                "air",
                output_dir,
            )
            overwrite_city_series(
                filter_by_cities(_build_daily_rows(validated, period), pending_cities),
                store,
            )
        log.info("committed wave %d of %d", batch_idx + 1, num_batches)
    return store


def resume_air_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
    cities_per_commit: int = CITIES_PER_COMMIT,
) -> DataFrame:
    """Ingest cities that have neither a workbook nor stored history, and return the outcome for every city.

    The outcome is ``skipped`` (has a workbook), ``ingested``, ``failed`` (responses produced no daily rows) or
    ``pending`` (no responses have landed). Rerunning retries failed and pending cities.
    """
    cities = read_table(spark, data_dir, "cities")
    responses = read_table(spark, data_dir, "air_responses")
    workbook_cities = read_table(spark, data_dir, "workbooks").select(
        extract_workbook_city(col("file_name")).alias("city")
    )
    target_cities = find_pending_cities(cities, workbook_cities)
    store = ingest_new_cities(
        responses,
        target_cities,
        resolve_output_dir(spark, output_dir),
        period,
        cities_per_commit,
    )
    ingest_stats = (
        filter_by_cities(store.read(), target_cities)
        .groupBy("city")
        .agg(
            expr("count(*) AS days"),
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
            expr("avg(aqi) AS mean_aqi"),
        )
    )
    city_status = (
        cities.join(
            workbook_cities.selectExpr("city", "true AS has_workbook"), "city", "left"
        )
        .join(responses.selectExpr("city", "true AS asked").distinct(), "city", "left")
        .join(ingest_stats, "city", "left")
    )
    outcome_cases = "WHEN has_workbook THEN 'skipped' WHEN days > 0 THEN 'ingested' WHEN asked THEN 'failed' ELSE 'pending'"
    return city_status.fillna(0, ["days"]).selectExpr(
        "city", f"CASE {outcome_cases} END AS outcome", *ingest_stats.columns[1:]
    )


def ingest_air_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HOLDOUT,
) -> DataFrame:
    """Aggregate raw hourly responses into the holdout table, imputing missing means with defaults.

    The table is written as CSV and reused once complete, so that all models are evaluated on the same rows.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store = Store(spark, f"{output_root}/holdout_{period.start}_{period.end}")
    if not store.exists:
        cities = read_table(spark, data_dir, "cities")
        with screened(spark, data_dir, "air", output_root) as validated:
            store = write_csv_table(
                filter_by_cities(
                    _build_daily_rows(validated, period, store_imputed=True), cities
                ),
                store.path,
            )
    return store.read()


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = WEATHER_COVERAGE,
) -> DataFrame:
    """Ingest raw weather responses into a daily CSV table. Keep the existing table if no response is accepted."""
    output_root = resolve_output_dir(spark, output_dir)
    cities = read_table(spark, data_dir, "cities")
    store = Store(spark, f"{output_root}/daily_weather")
    with screened(spark, data_dir, "weather", output_root) as validated:
        if store.exists and filter_accepted(validated).isEmpty():
            return store.read()
        weather_versions = extract_daily_weather(
            rank_fetches(filter_accepted(validated))
        )
        daily_weather = get_latest_daily_records(
            filter_by_period(weather_versions, period)
        ).select(*DAY_KEY, *WEATHER_COLUMNS)
        return write_csv_table(
            filter_by_cities(daily_weather, cities), store.path
        ).read()


def plan_backfill(
    spark: SparkSession,
    data_dir: str,
    air_period: Period = AIR_COVERAGE,
    weather_period: Period = WEATHER_COVERAGE,
) -> DataFrame:
    """Return the backfill requests: each listed city's missing date ranges, with the coordinates to query."""
    cities = read_table(spark, data_dir, "cities")

    def build_requests(source: str, period: Period) -> DataFrame:
        locations = cities.selectExpr(
            "city",
            f"'{source}' AS source",
            f"{source}_lat AS lat",
            f"{source}_lon AS lon",
        )
        gaps = find_missing_date_ranges(
            read_table(spark, data_dir, f"daily_{source}"), locations, period
        )
        return gaps.select(
            "city", "source", "start_date", "end_date", "days", "lat", "lon"
        )

    return build_requests("air", air_period).unionByName(
        build_requests("weather", weather_period)
    )
