"""Forecasting from a lagging archive, using live observations to fill in the missing recent days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from plumecast.columns import LOOK_BACK_ROWS
from plumecast.model.forecaster import CURRENT, load_model
from plumecast.model.forecasting import forecast_next_day
from plumecast.model.scoring import build_serving_inputs
from plumecast.operators.live import provisional_days
from plumecast.operators.panel import get_panel_tails
from plumecast.plans.ingest import screened
from plumecast.plans.live import load_city_locations
from plumecast.session import resolve_output_dir, run_concurrently
from plumecast.sources.exports import write_table
from plumecast.sources.responses import extract_observations
from plumecast.sources.tables import read_table


def forecast_from_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2026, 5, 27),
    model: str = CURRENT,
) -> DataFrame:
    """Forecast the day after the latest live observations, given an archive that is complete only up to ``cut_off``.

    Later observations are aggregated into provisional daily rows, which are written to a separate table and unioned
    with the archive for this forecast only. ``observations`` is a city's live observation count, and ``live_aqi``
    lists its provisional daily AQI values. Cities without live observations are forecast from the archive alone.
    """
    output_path = resolve_output_dir(spark, output_dir)
    forecaster, locations_df = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, model),
        lambda: load_city_locations(spark, data_dir, output_path),
    )
    with screened(spark, data_dir, "live", output_path) as responses_df:
        observations_df = extract_observations(responses_df).filter(
            to_date("pub_time") > cut_off
        )
        provisional_df = write_table(
            provisional_days(observations_df, locations_df),
            f"{output_path}/provisional_days",
        ).read()
    air_df, weather_df = (
        read_table(spark, data_dir, name).filter(col("obs_date") <= cut_off)
        for name in ("daily_air", "daily_weather")
    )
    tails_df = get_panel_tails(
        air_df.unionByName(provisional_df.drop("readings")),
        weather_df,
        forecaster.steps + LOOK_BACK_ROWS,
    )
    live_summary_df = provisional_df.groupBy("city").agg(
        expr("sum(readings) AS readings"),
        expr("sort_array(collect_list(struct(obs_date, aqi))).aqi AS indices"),
    )
    forecasts_df = forecast_next_day(
        build_serving_inputs(tails_df, forecaster), forecaster
    )
    live_exprs = [
        "coalesce(readings, 0) AS observations",
        "coalesce(indices, array()) AS live_aqi",
    ]
    enriched_df = forecasts_df.join(live_summary_df, "city", "left").selectExpr(
        "city", *live_exprs, *forecasts_df.columns[1:]
    )
    return write_table(enriched_df, f"{output_path}/live_forecasts").read()
