"""Registry of all jobs by name, in pipeline order from ingestion to forecasting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from plumecast.plans import (
    bridging,
    deliveries,
    end_to_end,
    evaluation,
    explore,
    features,
    forecast,
    gaps,
    ingest,
    ledger,
    linear,
    live,
    onboarding,
    publishing,
    readings,
    selection,
    training,
    workbooks,
)
from plumecast.streaming import daily as daily_streams
from plumecast.streaming import live as live_streams
from plumecast.streaming import readings as readings_streams

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        onboarding.seed_cities,
        onboarding.city_name_check,
        onboarding.import_csv_table,
        ingest.ingest_air_history,
        ingest.resume_air_ingest,
        ingest.ingest_air_holdout,
        ingest.ingest_weather,
        ingest.validate_responses,
        ingest.decode_hourly,
        ingest.fetch_revisions,
        ingest.plan_backfill,
        ingest.decode_weather,
        workbooks.merge_workbooks,
        workbooks.read_workbooks,
        workbooks.refresh_workbooks,
        workbooks.write_workbooks,
        deliveries.read_daily_files,
        deliveries.upsert_daily_files,
        deliveries.export_city_history,
        live.live_snapshot,
        live.resolve_locations,
        live.decode_live,
        live.live_index_check,
        readings.compact_readings,
        readings.rollup_daily_aqi,
        readings.screen_readings,
        readings.station_health,
        readings.reconcile_daily_aqi,
        readings.ozone_peak_8h,
        readings.approx_pollutant_quantiles,
        readings.approx_station_hours,
        explore.explore_trends,
        explore.pollutant_sub_indices,
        explore.rank_cities,
        explore.daily_envelope,
        explore.pollutant_correlations,
        explore.series_profile,
        explore.seasonal_profile,
        explore.monthly_trend,
        explore.band_days,
        explore.pollution_episodes,
        explore.dominant_pollutants,
        explore.weather_effects,
        explore.weather_adjusted_trend,
        explore.aqi_autocorrelation,
        explore.city_synchrony,
        explore.closest_cities,
        explore.airshed_groups,
        gaps.estimate_missing_days,
        features.build_panel,
        features.build_features,
        features.feature_drift,
        features.fit_scaler,
        features.holdout_features,
        features.refresh_features,
        features.sliding_sequences,
        features.walk_forward_folds,
        features.fold_scalers,
        features.select_best_features,
        features.latest_window,
        forecast.forecast_next_day,
        forecast.publish_forecast_map,
        forecast.history_with_forecast,
        forecast.forecast_week_ahead,
        forecast.forecast_intervals,
        forecast.forecast_attention,
        bridging.forecast_from_live,
        publishing.publish_outputs,
        publishing.publish_daily_history,
        ledger.nightly_forecast_ledger,
        evaluation.evaluate_holdout,
        evaluation.model_report,
        evaluation.score_sequences,
        evaluation.attention_profile,
        evaluation.validation_metrics,
        evaluation.holdout_comparison,
        evaluation.baseline_skill,
        evaluation.compare_models,
        evaluation.band_confusion,
        evaluation.feature_ablation,
        training.train_forecaster,
        training.train_compact_forecaster,
        training.train_default_networks,
        training.train_until_plateau,
        training.resume_training,
        training.fine_tune_forecaster,
        selection.walk_forward_cv,
        selection.compact_walk_forward_cv,
        selection.scaler_leakage,
        selection.learning_curve,
        selection.tune_forecaster,
        selection.tune_compact_forecaster,
        linear.robust_linear_forecaster,
        linear.city_autoregressions,
        linear.polluted_day_risk,
        end_to_end.end_to_end_forecast,
        end_to_end.compact_end_to_end_forecast,
        daily_streams.stream_panel,
        daily_streams.stream_forecasts,
        live_streams.stream_live_snapshot,
        live_streams.stream_live_alerts,
        live_streams.stream_live_envelope,
        live_streams.stream_feed_health,
        readings_streams.stream_air_ingest,
        readings_streams.stream_daily_aqi,
        readings_streams.stream_day_close,
        readings_streams.stream_rolling_aqi,
    )
}
