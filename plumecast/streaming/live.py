"""Streaming jobs over the live provider's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from plumecast.operators import live
from plumecast.plans.live import load_city_locations
from plumecast.session import (
    cached,
    checkpoint_reliably,
    resolve_output_dir,
    run_concurrently,
    ensure_min_parallelism,
)
from plumecast.sources.layouts import daily_layout, hash_bucket_layout
from plumecast.sources.responses import (
    extract_observations,
    judge_responses,
    extract_poll_outcomes,
    quarantine_responses,
)
from plumecast.sources.store import Store
from plumecast.sources.verdicts import filter_accepted
from plumecast.streaming.journal import MergeOnReadStore
from plumecast.streaming.runner import TriggerConfig, read_landing_stream, run_stream
from plumecast.streaming.snapshots import select_snapshot_updates


def _validate_live_responses(responses_df: DataFrame) -> DataFrame:
    return judge_responses(ensure_min_parallelism(responses_df), "live")


def _extract_reported_aqi(responses_df: DataFrame) -> DataFrame:
    observations_df = extract_observations(
        _validate_live_responses(responses_df)
    ).filter("pub_time IS NOT NULL")
    return observations_df.select("location_id", *live.PUBLICATION_ORDER, "aqi")


def stream_live_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest observation for each city. An older publication or a failed poll never overwrites it.

    A single query parses each body once and emits both the updated observations and the responses to quarantine.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_live_snapshot"
    locations_df = load_city_locations(spark, data_dir, job_dir)
    result_store = Store(spark, f"{job_dir}/snapshot", hash_bucket_layout(spark))
    polls_df = read_landing_stream(spark, data_dir, "live_responses", pace)

    def process_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            # Materialize the batch: state is committed only for computed partitions, and a join may skip those that cannot match.
            updates_df.count()
            run_concurrently(
                spark,
                lambda: quarantine_responses(
                    updates_df.select(*polls_df.columns, "verdict"), "live", job_dir
                ),
                lambda: result_store.upsert(
                    live.build_snapshot(locations_df, filter_accepted(updates_df)),
                    ["city"],
                ),
            )

    run_stream(
        select_snapshot_updates(judge_responses(polls_df, "live")),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def stream_live_envelope(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the hourly range and mean of the live AQI per province, counting each city once."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_live_envelope"
    locations_df = load_city_locations(spark, data_dir, job_dir)
    hourly_store = MergeOnReadStore(
        Store(spark, f"{job_dir}/location_hours", daily_layout("pub_time")),
        live.last_of_each_hour,
    )
    result_store = Store(spark, f"{job_dir}/envelope", daily_layout("hour_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = hourly_store.add(_extract_reported_aqi(batch_df), batch_id)
        result_store.replace_parts(
            live.compute_hourly_envelope(
                hourly_store.current(partitions), locations_df
            ),
            partitions,
        )

    run_stream(
        read_landing_stream(spark, data_dir, "live_responses", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def _rebuild_alerts(
    alerts_store: Store, spans_store: Store, updates_df: DataFrame
) -> None:
    """Rebuild the alerts that end within the alert gap of a new publication, or later. Earlier alerts are not read."""

    def read_since(store: Store, time_col: str, cutoffs_df: DataFrame) -> DataFrame:
        (first_day,) = cutoffs_df.agg(expr("string(date(min(since)))")).first()
        recent_df = store.read(f"part_day >= '{first_day}'").join(
            cutoffs_df, "location_id"
        )
        return recent_df.filter(f"{time_col} >= since").drop("since")

    lookback_start = expr(
        f"timestampadd(HOUR, -{live.ALERT_GAP_HOURS}, min(pub_time)) AS since"
    )
    affected_df = updates_df.groupBy("location_id").agg(lookback_start)
    existing_df = read_since(alerts_store, "ended_at", affected_df)
    candidate_cutoffs_df = affected_df.union(
        existing_df.select("location_id", "started_at")
    )
    cutoffs_df = checkpoint_reliably(
        candidate_cutoffs_df.groupBy("location_id").agg(F.min("since").alias("since"))
    )
    rebuilt_df = live.merge_alert_spans(
        read_since(spans_store, "started_at", cutoffs_df)
    )
    added_df = rebuilt_df.subtract(existing_df)
    removed_df = existing_df.subtract(rebuilt_df)
    alerts_store.upsert(
        added_df, ["location_id", "started_at"], scope=added_df.union(removed_df)
    )


def stream_live_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track pollution alerts per location: runs of high observations that are at most three hours apart.

    A late or revised response can merge, split or retract alerts, which a session window could not undo. The daily
    alert spans are therefore recomputed for the affected days, and the surrounding alerts are rebuilt from the spans.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_live_alerts"
    publications_store = MergeOnReadStore(
        Store(spark, f"{job_dir}/publications", daily_layout("pub_time")),
        live.publications,
    )
    spans_store = Store(spark, f"{job_dir}/daily_pieces", daily_layout("started_at"))
    result_store = Store(spark, f"{job_dir}/alerts", daily_layout("ended_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(live.publications(_extract_reported_aqi(batch_df))) as updates_df:
            partitions = publications_store.add(updates_df, batch_id)
            spans_store.replace_parts(
                live.build_daily_alerts(publications_store.current(partitions)),
                partitions,
            )
            if not result_store.exists:
                result_store.replace(live.merge_alert_spans(spans_store.read()))
            elif not updates_df.isEmpty():
                _rebuild_alerts(result_store, spans_store, updates_df)

    run_stream(
        read_landing_stream(spark, data_dir, "live_responses", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Monitor the live feed for failed polls and stale responses per hour. A redelivered response counts once."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_feed_health"
    polls_store = MergeOnReadStore(
        Store(spark, f"{job_dir}/polls", daily_layout("fetched_at")), DataFrame.distinct
    )
    result_store = Store(spark, f"{job_dir}/hours", daily_layout("hour_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = polls_store.add(
            extract_poll_outcomes(_validate_live_responses(batch_df)), batch_id
        )
        result_store.replace_parts(
            live.compute_feed_health(polls_store.current(partitions)), partitions
        )

    run_stream(
        read_landing_stream(spark, data_dir, "live_responses", pace),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return result_store.read()
