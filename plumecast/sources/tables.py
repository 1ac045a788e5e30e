"""Input tables and their declared schemas.

A data directory holds each table either as ``<name>.parquet`` (a file or directory) or as a ``Store`` at
``<name>`` written by an earlier job, so one job's output directory can be the next job's data directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from plumecast.errors import MissingInputError, SchemaError
from plumecast.session import sized_for
from plumecast.sources.files import HadoopDirectory
from plumecast.sources.layouts import get_buckets_per_month
from plumecast.sources.store import READ_OPTIONS, Store

_RESPONSE_SCHEMA_TEMPLATE = "response_id bigint, {key} string, fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "cities": "city string, ordinal bigint, short_name string, province string, featured boolean, "
    "air_lat double, air_lon double, weather_lat double, weather_lon double",
    "hourly_readings": "city string, station_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
    "pm25 double, pm10 double, o3 double, so2 double, no2 double, co_ug double",
    "daily_air": "city string, obs_date date, "
    "pm25 double, pm10 double, o3 double, so2 double, no2 double, co double, aqi int",
    "daily_weather": "city string, obs_date date, temperature double, precipitation double, wind_speed double",
    "air_responses": _RESPONSE_SCHEMA_TEMPLATE.format(key="city"),
    "weather_responses": _RESPONSE_SCHEMA_TEMPLATE.format(key="city"),
    "location_responses": _RESPONSE_SCHEMA_TEMPLATE.format(key="short_name"),
    "live_responses": _RESPONSE_SCHEMA_TEMPLATE.format(key="location_id"),
    "workbooks": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "daily_files": "file_id bigint, landed_at timestamp_ntz, csv_text string",
    "model_weights": "model_name string, tensor string, dims array<int>, weights array<double>",
    "model_scalers": "model_name string, feature string, center double, spread double",
}


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a ``SchemaError`` listing any ``columns`` missing from ``df``."""
    actual_columns = set(df.columns)
    if missing_columns := [name for name in columns if name not in actual_columns]:
        raise SchemaError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    type_groups = (NumericType, (TimestampType, TimestampNTZType))
    return actual == expected or any(
        isinstance(actual, group) and isinstance(expected, group)
        for group in type_groups
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema of table ``name``, casting compatible types and dropping extra columns."""
    expected = StructType.fromDDL(SCHEMAS[name])
    actual = df.schema
    require_columns(df, expected.names, name)
    for field in expected:
        if not _is_compatible_type(actual[field.name].dataType, field.dataType):
            raise SchemaError(
                f"{name} has {actual[field.name].simpleString()} instead of {field.simpleString()}"
            )
    if actual.simpleString() == expected.simpleString():
        return df
    return df.select(*[df[field.name].cast(field.dataType) for field in expected])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``, either as plain Parquet or as a ``Store``."""
    return (
        HadoopDirectory(spark, data_dir).has(f"{name}.parquet")
        or Store(spark, f"{data_dir}/{name}").exists
    )


def size_tasks_for_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> AbstractContextManager[None]:
    """Size tasks for the named tables that exist, so that each task's cities share a single monthly bucket."""
    directory = HadoopDirectory(spark, data_dir)
    total_bytes = sum(
        directory.size(path)
        for name in names
        for path in (f"{name}.parquet", name)
        if directory.has(path)
    )
    return sized_for(spark, total_bytes, get_buckets_per_month(spark))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    if HadoopDirectory(spark, data_dir).has(f"{name}.parquet"):
        return enforce_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)
    store = Store(spark, f"{data_dir}/{name}")
    if not store.exists:
        raise MissingInputError(f"{data_dir} has no table {name}")
    return enforce_schema(store.read(), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``<name>.parquet``, using the declared schema."""
    if not HadoopDirectory(spark, data_dir).has(f"{name}.parquet"):
        raise MissingInputError(f"{data_dir} has no landing folder {name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob can also match a single file; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_csv_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read UTF-8 CSV files, failing on a malformed line or a header that does not match the schema."""
    return spark.read.options(**READ_OPTIONS["csv"]).schema(ddl).csv(path)
