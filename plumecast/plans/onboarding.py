"""Onboarding jobs that seed and validate the city list and import existing CSV files as input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from plumecast.columns import DAY_KEY, MEASUREMENT_COLUMNS
from plumecast.functions.parsing import normalize_date
from plumecast.operators.quality import check_city_names
from plumecast.operators.series import (
    conform_columns,
    distinct_days,
    sort_series_for_write,
)
from plumecast.session import resolve_output_dir
from plumecast.sources.cities import build_city_dimension
from plumecast.sources.daily_files import COLUMNS, HEADER
from plumecast.sources.exports import write_table
from plumecast.sources.tables import (
    enforce_schema,
    has_table,
    read_csv_table,
    read_table,
    require_columns,
)


def seed_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``cities`` table from ``data_dir``, falling back to the built-in list for one province."""
    cities = (
        read_table(spark, data_dir, "cities")
        if has_table(spark, data_dir, "cities")
        else build_city_dimension(spark)
    )
    return write_table(cities, f"{resolve_output_dir(spark, output_dir)}/cities").read()


def city_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the short names used as lookup keys: cities that share one resolve to the same live location."""
    return check_city_names(read_table(spark, data_dir, "cities"))


def import_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "daily_air",
    files: str = "*.csv",
) -> DataFrame:
    """Import CSV ``files`` from ``data_dir`` as the ``daily_air`` or ``daily_weather`` input table.

    Headers may use the canonical column names or those of the delivered files (``date``, ``PM2.5`` and so on). The
    files must be well-formed; use ``upsert_daily_files`` for deliveries with malformed lines.
    """
    path = f"{data_dir}/{files}"
    canonical_names = dict(zip(HEADER.split(","), COLUMNS, strict=True))
    column_mapping = {
        header: canonical_names.get(header, header)
        for header in spark.read.csv(path, header=True).columns
    }
    ddl = ", ".join(
        f"`{header}` {'double' if name in MEASUREMENT_COLUMNS else 'string'}"
        for header, name in column_mapping.items()
    )
    df = conform_columns(read_csv_table(spark, path, ddl), column_mapping)
    require_columns(df, DAY_KEY, path)
    parsed_date = coalesce(
        normalize_date(col("obs_date")),
        raise_error(format_string("not a date: %s", "obs_date")),
    )
    deduplicated = distinct_days(
        enforce_schema(df.withColumn("obs_date", parsed_date), table)
    )
    return write_table(
        sort_series_for_write(deduplicated),
        f"{resolve_output_dir(spark, output_dir)}/{table}",
    ).read()
