"""Validate landed HTTP responses and extract records from the accepted ones.

All transformations are row-wise and work in both batch and streaming, so no response can affect another.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from plumecast.functions.parsing import (
    calendar_day,
    clock_minute,
    decimal_number,
    local_time,
    whole_number,
)
from plumecast.sources.verdicts import (
    OK,
    filter_accepted,
    first_failed_check,
    write_quarantine,
    filter_rejected,
    select_without_pushdown,
)

# The request key column for each source.
REQUEST_KEYS = {
    "air": "city",
    "weather": "city",
    "location": "short_name",
    "live": "location_id",
}

# Output column names mapped to the providers' JSON keys.
AIR_KEYS = {
    "pm25": "pm2_5",
    "pm10": "pm10",
    "o3": "ozone",
    "so2": "sulphur_dioxide",
    "no2": "nitrogen_dioxide",
    "co_ug": "carbon_monoxide",
}
WEATHER_KEYS = {
    "temperature": "temperature_2m_mean",
    "precipitation": "precipitation_sum",
    "wind_speed": "wind_speed_10m_max",
}
LIVE_KEYS = {
    "pm25": "pm2p5",
    "pm10": "pm10",
    "o3": "o3",
    "so2": "so2",
    "no2": "no2",
    "co": "co",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_FIRST_MATCH_ID_SQL = "try_variant_get(get(payload, 0), '$.id', 'string')"


@dataclass(frozen=True)
class _SeriesSpec:
    """Describes a time series body whose ``section`` holds a time array and a parallel array for each metric."""

    section: str
    time_column: str
    read_time: Callable[[Column], Column]
    keys: dict[str, str]


_AIR_SPEC = _SeriesSpec("hourly", "ts", clock_minute, AIR_KEYS)
_WEATHER_SPEC = _SeriesSpec("daily", "obs_date", calendar_day, WEATHER_KEYS)


def _parse_body(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Add the ``parsed`` body and a ``frame`` column used to check that it is exactly one complete JSON object.

    ``from_json`` ignores anything after the first value and returns partial results for truncated input. To detect
    both, the body is also parsed in an array with a trailing sentinel, which is reached only if the body is well formed.
    """
    wrapped_body = concat(lit("["), col("body"), lit(',{"_end_of_body":true}]'))
    return responses_df.withColumns(
        {
            "frame": from_json(
                wrapped_body,
                "array<struct<_end_of_body boolean>>",
                _STRICT_JSON_OPTIONS,
            ),
            "parsed": from_json("body", body_schema, _STRICT_JSON_OPTIONS),
        }
    )


def _add_verdict(df: DataFrame, **checks: Column) -> DataFrame:
    is_single_object = expr(
        "size(frame) = 2 AND get(frame, 0) IS NOT NULL AND get(frame, 1)._end_of_body"
    )
    verdict = first_failed_check(
        http=expr("http_status = 200"), json=is_single_object, **checks
    )
    validated_df = select_without_pushdown(
        df, *df.drop("frame", "parsed").columns, verdict
    )
    return validated_df.withColumn("body", expr(f"if(verdict = '{OK}', NULL, body)"))


def _validate_series_responses(responses_df: DataFrame, spec: _SeriesSpec) -> DataFrame:
    value_fields = ", ".join(f"{key} array<double>" for key in spec.keys.values())
    parsed_df = _parse_body(
        responses_df,
        f"{spec.section} struct<time array<string>, {value_fields}>, _misfit string",
    )
    section = f"parsed.{spec.section}"
    times = transform(f"{section}.time", spec.read_time)
    values = [expr(f"{section}.{key} AS {name}") for name, key in spec.keys.items()]
    conditions = [
        "parsed._misfit IS NULL",
        f"size({section}.time) > 0",
        f"forall(payload.{spec.time_column}, moment -> moment IS NOT NULL)",
        *[
            f"size({section}.{key}) = size({section}.time)"
            for key in spec.keys.values()
        ],
    ]
    parsed_df = parsed_df.withColumn(
        "payload", struct(times.alias(spec.time_column), *values)
    )
    return _add_verdict(parsed_df, content=expr(" AND ".join(conditions)))


def _validate_coded_responses(
    responses_df: DataFrame, section: str, section_type: str, content_check: str
) -> DataFrame:
    # Parsing the code as a variant preserves its JSON type, so the number 200 does not match the string "200".
    parsed_df = _parse_body(responses_df, f"code variant, {section} {section_type}")
    parsed_df = parsed_df.withColumn("payload", col(f"parsed.{section}"))
    return _add_verdict(
        parsed_df, code=to_json("parsed.code") == '"200"', content=expr(content_check)
    )


def judge_responses(responses_df: DataFrame, source: str) -> DataFrame:
    """Validate one source's responses, adding a ``verdict`` and typed ``payload``. Only rejected rows keep their body.

    The verdict is the first failed check: ``http`` (the status is not 200), ``json`` (the body is not one complete
    object), ``code`` (the provider's status code is not "200") or ``content`` (arrays are missing, empty, unequal in
    length or unparseable; no location match; no observation). If all checks pass, it is ``ok``.
    """
    match source:
        case "air":
            return _validate_series_responses(responses_df, _AIR_SPEC)
        case "weather":
            return _validate_series_responses(responses_df, _WEATHER_SPEC)
        case "location":
            return _validate_coded_responses(
                responses_df,
                "location",
                "array<variant>",
                f"{_FIRST_MATCH_ID_SQL} != ''",
            )
        case "live":
            return _validate_coded_responses(
                responses_df, "now", "map<string, string>", "size(payload) > 0"
            )
    raise ValueError(
        f"unknown source {source!r}; expected one of {', '.join(REQUEST_KEYS)}"
    )


def quarantine_responses(validated_df: DataFrame, source: str, output_dir: str) -> None:
    """Write rejected responses to quarantine with their bodies and verdicts."""
    write_quarantine(
        filter_rejected(validated_df).drop("payload"),
        output_dir,
        f"{source}_responses",
        "response_id",
        "fetched_at",
    )


def _explode_series(validated_df: DataFrame, spec: _SeriesSpec) -> DataFrame:
    """Explode each accepted response into one row per timestamp, keeping the last entry for duplicate timestamps."""
    lineage_columns = [
        name
        for name in ("fetched_at", "response_id", "fetch_rank")
        if name in validated_df.columns
    ]
    arrays_df = filter_accepted(validated_df).select(
        "city", *lineage_columns, "payload.*"
    )
    time_column = spec.time_column
    positions = sequence(lit(0), size(time_column) - 1).alias("position")
    entries = sort_array(arrays_zip(time_column, positions, *spec.keys)).alias("entry")
    next_times = F.slice(sort_array(time_column), 2, size(time_column)).alias(
        "following"
    )
    exploded_df = arrays_df.select(
        "city", *lineage_columns, inline(arrays_zip(entries, next_times))
    )
    return exploded_df.filter(f"NOT entry.{time_column} <=> following").select(
        "city", "entry.*", *lineage_columns
    )


def extract_hourly_air(validated_df: DataFrame) -> DataFrame:
    """Return one row per hour of each accepted air response, with its array ``position``. Fetches may overlap."""
    return _explode_series(validated_df, _AIR_SPEC)


def extract_daily_weather(validated_df: DataFrame) -> DataFrame:
    """Return one row per day of each accepted weather response, with its array ``position``. Fetches may overlap."""
    return _explode_series(validated_df, _WEATHER_SPEC)


def extract_locations(validated_df: DataFrame) -> DataFrame:
    """Return the best match's ID and the match count for each accepted location lookup."""
    return filter_accepted(validated_df).selectExpr(
        "short_name",
        "fetched_at",
        "response_id",
        f"{_FIRST_MATCH_ID_SQL} AS location_id",
        "size(payload) AS match_count",
    )


def observation_columns() -> list[Column]:
    """Return typed observation columns from a live response's payload. Missing or unparseable values become null."""
    payload = col("payload")
    return [
        local_time(payload["pubTime"]).alias("pub_time"),
        whole_number(payload["aqi"]).alias("aqi"),
        payload["category"].alias("category"),
        payload["primary"].alias("primary_pollutant"),
        *[decimal_number(payload[key]).alias(name) for name, key in LIVE_KEYS.items()],
    ]


def extract_observations(validated_df: DataFrame) -> DataFrame:
    """Return the observation from each accepted live response."""
    return filter_accepted(validated_df).select(
        "response_id", "location_id", "fetched_at", *observation_columns()
    )


def extract_poll_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return each live response's verdict and, if it was accepted, its publication time."""
    pub_time = when(col("verdict") == OK, local_time(col("payload")["pubTime"]))
    return validated_df.select(
        "response_id",
        "location_id",
        "fetched_at",
        "verdict",
        pub_time.alias("pub_time"),
    )
