"""Deduplication and version resolution for records delivered more than once.

Every rule is an aggregation. Partial aggregation before the shuffle keeps keys with many duplicates or versions from
causing skew, and the result is unaffected by input order, batching or replays.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
)

from plumecast.columns import (
    AIR_QUALITY_COLUMNS,
    DAY_KEY,
    HOURLY_POLLUTANTS,
    READING_KEY,
)
from plumecast.functions.parsing import finite_or_null

FETCH_ORDER = ("fetched_at", "response_id")
DELIVERY_ORDER = ("landed_at", "file_id", "line_no")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls first.

    ``totals`` are aggregates over all rows of a key, and replace the columns of the same name.
    """
    value_cols = ", ".join(
        name for name in df.columns if name not in (*key_cols, *totals)
    )
    latest_row = expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_cols)})) AS winner"
    )
    extra_aggs = [agg.alias(name) for name, agg in totals.items()]
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *extra_aggs)
        .select(*key_cols, "winner.*", *totals)
    )


def _get_max_rank_records(
    df: DataFrame, key_cols: Sequence[str], rank_expr: str, *totals: Column
) -> DataFrame:
    """Return the row with the highest ``rank_expr`` for each key. Tied rows must be exact duplicates.

    Columns are aggregated individually rather than as a struct, which allows a hash aggregate and avoids a sort.
    """
    value_aggs = [
        expr(f"max_by({name}, {rank_expr}) AS {name}")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*value_aggs, *totals)


def rank_fetches(validated_df: DataFrame, raw_df: DataFrame | None = None) -> DataFrame:
    """Deduplicate validated responses and add a ``fetch_rank`` that increases with recency. Ranks are not consecutive.

    Only the response keys are sorted, range-partitioned regardless of city, so a city with most of the fetches does
    not cause skew. Unless ``validated_df`` is cached, pass the landing table as ``raw_df`` to get the keys without
    reading the response bodies again.
    """
    keys_df = (
        (validated_df if raw_df is None else raw_df).select(*FETCH_ORDER).distinct()
    )
    # Keys are unique, so a retried task assigns the same IDs within its range.
    ranks_df = keys_df.orderBy(*FETCH_ORDER).select(
        "response_id", monotonically_increasing_id().alias("fetch_rank")
    )
    response_set = collect_set(struct(*validated_df.drop("response_id").columns))
    deduplicated_df = (
        validated_df.groupBy("response_id")
        .agg(response_set[0].alias("response"))
        .select("response_id", "response.*")
    )
    return deduplicated_df.join(ranks_df, "response_id")


def get_latest_hourly_records(fetched: DataFrame) -> DataFrame:
    """Return the record with the highest ``fetch_rank`` for each city and hour."""
    return _get_max_rank_records(fetched, ("city", "ts"), "fetch_rank")


def get_latest_daily_records(fetched: DataFrame) -> DataFrame:
    """Return the record with the highest ``fetch_rank`` for each city and day."""
    return _get_max_rank_records(fetched, DAY_KEY, "fetch_rank")


def newest_hours_so_far(fetched: DataFrame) -> DataFrame:
    """Streaming variant of ``get_latest_hourly_records``, for fetches that have no final rank."""
    return get_latest_records(fetched, ("city", "ts"), FETCH_ORDER)


def merge_by_source_priority(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per city and day, taken in full from the first of ``sources`` that contains it.

    Each source must be unique by city and day. ``source`` names the selected source, ``source_count`` counts the
    sources with that key, and ``aqi_range`` is the difference between their highest and lowest AQI.
    """
    ranked_dfs = [
        df.selectExpr(*DAY_KEY, *AIR_QUALITY_COLUMNS, f"{priority} AS source")
        for priority, df in enumerate(sources.values())
    ]
    extra_aggs = expr("int(count(*)) AS source_count"), expr(
        "bigint(max(aqi)) - min(aqi) AS aqi_range"
    )
    merged_df = _get_max_rank_records(
        reduce(DataFrame.union, ranked_dfs), DAY_KEY, "-source", *extra_aggs
    )
    return merged_df.withColumn("source", get(lit(list(sources)), "source"))


def deduplicate_sheet_rows(sheet_df: DataFrame) -> DataFrame:
    """Deduplicate workbook rows by city and day, keeping the lowest sheet row number."""
    return _get_max_rank_records(
        sheet_df.select(*DAY_KEY, *AIR_QUALITY_COLUMNS, "sheet_row"),
        DAY_KEY,
        "-sheet_row",
    ).drop("sheet_row")


def distinct_versions(feed: DataFrame) -> DataFrame:
    """Drop exact duplicates from the station feed."""
    return feed.dropDuplicates([*READING_KEY, "received_at"])


def current_readings(feed: DataFrame, *totals: Column) -> DataFrame:
    """Return the latest received version of each station reading, with NaN and infinities replaced by null.

    Tied versions are exact duplicates, so aggregating each column individually yields consistent rows and allows a
    hash aggregate.
    """
    value_aggs = [
        finite_or_null(f"max_by({name}, received_at)").alias(name)
        for name in HOURLY_POLLUTANTS
    ]
    return feed.groupBy(*READING_KEY).agg(
        expr("max(received_at) AS received_at"), *totals, *value_aggs
    )


def compact_readings(versions_df: DataFrame) -> DataFrame:
    """Return current readings with their first arrival time and version count. The input must be deduplicated."""
    return current_readings(
        versions_df,
        expr("min(received_at) AS first_received_at"),
        expr("count(*) AS versions"),
    )


def stored_days_to_versions(days: DataFrame) -> DataFrame:
    """Convert daily rows that predate any delivery to the input schema of ``settle_deliveries``."""
    null_delivery_cols = [
        "NULL::timestamp_ntz AS landed_at",
        "NULL::bigint AS file_id",
        "NULL::int AS line_no",
    ]
    return days.selectExpr(
        *DAY_KEY, *AIR_QUALITY_COLUMNS, *null_delivery_cols, "true AS was_stored"
    )


def delivered_lines_to_versions(lines_df: DataFrame) -> DataFrame:
    """Convert accepted lines of delivered files to the input schema of ``settle_deliveries``."""
    return lines_df.selectExpr(
        *DAY_KEY, *AIR_QUALITY_COLUMNS, *DELIVERY_ORDER, "false AS was_stored"
    )


def settle_deliveries(days: DataFrame) -> DataFrame:
    """For each city and day, return the last line of the most recently landed file, falling back to the stored row."""
    return get_latest_records(
        days, DAY_KEY, DELIVERY_ORDER, was_stored=F.max("was_stored")
    )
