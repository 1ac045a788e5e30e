"""Parse delivered CSV files of daily rows line by line, so that a malformed line does not affect the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from plumecast.columns import AIR_QUALITY_COLUMNS, DAY_KEY, POLLUTANTS
from plumecast.functions.parsing import (
    TIME_PATTERN,
    decimal_number,
    normalize_date,
    whole_number,
)
from plumecast.sources.verdicts import (
    OK,
    first_failed_check,
    write_quarantine,
    filter_rejected,
    select_without_pushdown,
)

HEADER = "city,date,PM2.5,PM10,O3,SO2,NO2,CO,AQI"
COLUMNS = (*DAY_KEY, *AIR_QUALITY_COLUMNS)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote each field."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    text = regexp_replace("csv_text", r"\A﻿", "")
    split_df = files.select(
        "file_id", "landed_at", split(text, r"\r?\n").alias("lines")
    )
    split_df = split_df.withColumn("has_header", get("lines", 0) == HEADER)
    lines_df = split_df.select(
        "file_id",
        "landed_at",
        "has_header",
        posexplode("lines").alias("position", "line"),
    )
    return lines_df.filter("position > 0 AND line != ''").withColumn(
        "line_no", col("position") + 1
    )


def judge_daily_files(files: DataFrame) -> DataFrame:
    """Validate each non-empty line after the header, returning its parsed values if valid, otherwise the raw ``line``.

    ``verdict`` is the first failed check: ``header`` (unexpected first line), ``fields`` (field count is not nine),
    ``key`` (missing city or invalid date) or ``value`` (unparseable number). It is ``ok`` if all checks pass.
    """
    lines_df = _split_into_lines(files).withColumn("fields", _fields(col("line")))
    raw_columns = {
        name: expr(f"nullif(get(fields, {index}), '')")
        for index, name in enumerate(COLUMNS)
    }
    typed_columns = {
        "city": raw_columns["city"],
        "obs_date": normalize_date(
            raw_columns["obs_date"], time_of_day=f" {TIME_PATTERN}"
        ),
        **{name: decimal_number(raw_columns[name]) for name in POLLUTANTS},
        "aqi": whole_number(raw_columns["aqi"]),
    }
    pollutant_checks = [
        f"(get(fields, {COLUMNS.index(name)}) = '' OR {name} IS NOT NULL)"
        for name in POLLUTANTS
    ]
    verdict = first_failed_check(
        header=col("has_header"),
        fields=size("fields") == len(COLUMNS),
        key=expr("city IS NOT NULL AND obs_date IS NOT NULL"),
        value=expr(" AND ".join([*pollutant_checks, "aqi IS NOT NULL"])),
    )
    validated_df = select_without_pushdown(
        lines_df.withColumns(typed_columns),
        "file_id",
        "landed_at",
        "line_no",
        "line",
        *COLUMNS,
        verdict,
    )
    value_exprs = [f"if(verdict = '{OK}', {name}, NULL) AS {name}" for name in COLUMNS]
    return validated_df.selectExpr(
        "file_id",
        "line_no",
        "verdict",
        *value_exprs,
        "landed_at",
        f"if(verdict = '{OK}', NULL, line) AS line",
    )


def quarantine_lines(validated_df: DataFrame, output_dir: str) -> None:
    """Write rejected lines to quarantine with their raw text and ``verdict``."""
    rejected_df = filter_rejected(validated_df).select(
        "file_id", "landed_at", "line_no", "verdict", "line"
    )
    write_quarantine(rejected_df, output_dir, "daily_files", "file_id", "landed_at")
