"""Jobs that generate and publish forecasts from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumecast.model import forecasting
from plumecast.model.forecaster import CURRENT, Forecaster, load_model
from plumecast.model.scoring import build_model_inputs, build_serving_inputs
from plumecast.plans.inputs import air_days, load_recent_panel, load_full_panel
from plumecast.session import resolve_output_dir
from plumecast.sources.exports import write_json_map, write_json_table, write_table
from plumecast.sources.store import Store
from plumecast.sources.tables import read_table


def load_full_inputs_and_model(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[DataFrame, Forecaster]:
    """Return a saved model's inputs for all dates, along with the model."""
    forecaster = load_model(spark, data_dir, model)
    return build_model_inputs(load_full_panel(spark, data_dir), forecaster), forecaster


def _load_serving_inputs_and_model(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[DataFrame, Forecaster]:
    forecaster = load_model(spark, data_dir, model)
    return (
        build_serving_inputs(
            load_recent_panel(spark, data_dir, forecaster.steps), forecaster
        ),
        forecaster,
    )


def write_bundle(bundle: DataFrame, output_dir: str) -> DataFrame:
    """Write forecasts and their histories to a table, and export a JSON mapping of city to forecast."""
    saved_bundle = write_table(bundle, f"{output_dir}/forecast_bundle").read()
    write_json_map(saved_bundle, "city", "forecast", f"{output_dir}/forecast_json")
    return saved_bundle


def write_forecast_map(
    cities: DataFrame, bundle_dir: str, output_dir: str
) -> DataFrame:
    """Export the bundle in ``bundle_dir`` as one directory of JSON records, sorted by province and ordinal."""
    map_points = forecasting.forecast_map(
        Store(cities.sparkSession, f"{bundle_dir}/forecast_bundle").read(), cities
    )
    return write_json_table(
        map_points, f"{output_dir}/forecast_map", order=["province", "ordinal"]
    ).read()


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT,
) -> DataFrame:
    """Forecast each city's AQI for the day after its latest row, and save it bundled with the city's history."""
    forecaster = load_model(spark, data_dir, model)
    windows = build_serving_inputs(
        load_full_panel(spark, data_dir), forecaster, with_history=True
    )
    return write_bundle(
        forecasting.forecast_next_day(windows, forecaster, "history"),
        resolve_output_dir(spark, output_dir),
    )


def publish_forecast_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    model: str = CURRENT,
) -> DataFrame:
    """Publish the map dataset: each listed city's forecast with its AQI band, label and colour.

    ``bundle_dir`` is the output directory of a previous forecast run. If omitted, the forecast is generated first.
    """
    output_root = resolve_output_dir(spark, output_dir)
    cities = read_table(spark, data_dir, "cities")
    if bundle_dir is None:
        forecast_next_day(spark, data_dir, output_root, model)
    return write_forecast_map(cities, bundle_dir or output_root, output_root)


def history_with_forecast(
    spark: SparkSession, data_dir: str, model: str = CURRENT
) -> DataFrame:
    """Return each city's full AQI history with the next-day forecast appended."""
    forecasts = forecasting.forecast_next_day(
        *_load_serving_inputs_and_model(spark, data_dir, model)
    )
    return forecasting.append_forecast_to_history(air_days(spark, data_dir), forecasts)


def forecast_week_ahead(
    spark: SparkSession, data_dir: str, model: str = CURRENT, days: int = 7
) -> DataFrame:
    """Forecast several days ahead recursively, feeding each prediction back as the next input."""
    return forecasting.forecast_days_ahead(
        *_load_serving_inputs_and_model(spark, data_dir, model), days
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, model: str = CURRENT, coverage: float = 0.9
) -> DataFrame:
    """Compute next-day prediction intervals from the model's historical errors at similar AQI levels."""
    return forecasting.forecast_intervals(
        *load_full_inputs_and_model(spark, data_dir, model), coverage
    )


def forecast_attention(
    spark: SparkSession, data_dir: str, model: str = CURRENT
) -> DataFrame:
    """Return the attention weights over each city's input window and the resulting context vector."""
    return forecasting.forecast_attention(
        *_load_serving_inputs_and_model(spark, data_dir, model)
    )
