"""Fuzz tests comparing the readers with Python's built-in parsers on thousands of mutated synthetic inputs."""

import json
import random
import re
from datetime import datetime

import pytest

from plumecast.session import create_local_df
from plumecast.sources.daily_files import HEADER, judge_daily_files
from plumecast.sources.responses import AIR_KEYS, extract_observations, judge_responses
from plumecast.sources.tables import SCHEMAS
from plumecast.sources.workbooks import validate_workbooks, parse_workbook_files
from tests.building import (
    make_air_body,
    timestamp_at_hour,
    make_live_body,
    make_location_body,
    collect_sorted_tuples,
    make_workbook,
)

LIVE_BODY = make_live_body(timestamp_at_hour(0), 52, co="0.7")


def generate_mutations(text, count, symbols="0123456789.,:-+ eTZ\"'[]{}\\\tn"):
    rng = random.Random(0)
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 2)] = rng.choices(
                symbols, k=rng.randint(0, 2)
            )
        yield "".join(chars)


def parse_timestamp_strict(text, pattern):
    """Parse a timestamp, returning None unless the text matches the format exactly."""
    try:
        parsed = datetime.strptime(text, pattern)
    except (TypeError, ValueError):
        return None
    return (
        parsed
        if parsed.strftime(pattern.replace("%Y", f"{parsed.year:04d}")) == text
        else None
    )


def has_air_content(document):
    hourly = document["hourly"]
    times = hourly["time"]
    values = [hourly[key] for key in AIR_KEYS.values()]
    return (
        all(
            isinstance(series, list) and len(series) == len(times) > 0
            for series in (times, *values)
        )
        and all(parse_timestamp_strict(time, "%Y-%m-%dT%H:%M") for time in times)
        and all(
            type(value) in (int, float, type(None))
            for series in values
            for value in series
        )
    )


CONTENT_CHECKS = {
    "air": (make_air_body(timestamp_at_hour(0), 2), has_air_content),
    "location": (
        make_location_body("07", "8"),
        lambda document: document["location"][0]["id"] not in (None, ""),
    ),
    "live": (
        LIVE_BODY,
        lambda document: isinstance(document["now"], dict) and document["now"],
    ),
}


def reference_response_verdict(body, source):
    try:
        document = json.loads(body)
    except ValueError:
        return "json"
    if not isinstance(document, dict):
        return "json"
    if source != "air" and document.get("code") != "200":
        return "code"
    try:
        return "ok" if CONTENT_CHECKS[source][1](document) else "content"
    except (LookupError, TypeError):
        return "content"


def validate_bodies(spark, bodies, source):
    rows = [
        (response_id, "key", timestamp_at_hour(0), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return judge_responses(
        create_local_df(spark, rows, SCHEMAS[f"{source}_responses"]), source
    )


@pytest.mark.parametrize("source", CONTENT_CHECKS)
def test_response_verdicts_match_reference(spark, source):
    bodies = list(generate_mutations(CONTENT_CHECKS[source][0], 5000))
    validated_df = validate_bodies(spark, bodies, source)
    actual = {
        bodies[response_id]: verdict
        for response_id, verdict in collect_sorted_tuples(
            validated_df, "response_id", "verdict"
        )
    }
    assert {
        body: verdict
        for body, verdict in actual.items()
        if verdict != reference_response_verdict(body, source)
    } == {}
    assert len(set(actual.values())) >= 3


def test_decoding_tolerates_malformed_live_values(spark):
    texts = [
        *generate_mutations("2026-05-30T14:00+08:00", 3000),
        *generate_mutations("12.5", 500),
    ]
    bodies = [make_live_body(text, text, co=text) for text in texts]
    assert len(
        extract_observations(validate_bodies(spark, bodies, "live")).toArrow()
    ) == len(texts)


def reference_line_verdict(line):
    if len(fields := line.split(",")) != 9:
        return "fields"
    if not fields[0] or not (
        parse_timestamp_strict(fields[1], "%Y-%m-%d")
        or parse_timestamp_strict(fields[1], "%Y-%m-%d %H:%M:%S")
    ):
        return "key"
    numeric_matches = [
        re.fullmatch(r"|[+-]?(\d+\.?\d*|\.\d+)", field) for field in fields[2:8]
    ]
    return (
        "ok"
        if all(numeric_matches) and re.fullmatch(r"[+-]?\d+", fields[8])
        else "value"
    )


def test_line_verdicts_match_reference(spark):
    lines = list(
        generate_mutations(
            "甲,2025-02-28 10:00:00,1.5,,3,-4,5,0.6,52",
            5000,
            symbols="0123456789.,:-+ eT",
        )
    )
    files_df = create_local_df(
        spark,
        [(1, timestamp_at_hour(0), "\n".join([HEADER, *lines]))],
        SCHEMAS["daily_files"],
    )
    actual = {
        lines[line_no - 2]: verdict
        for line_no, verdict in collect_sorted_tuples(
            judge_daily_files(files_df), "line_no", "verdict"
        )
    }
    assert {
        line: verdict
        for line, verdict in actual.items()
        if verdict != reference_line_verdict(line)
    } == {}


def test_corrupted_workbook_is_fully_parsed_or_rejected(spark):
    content = make_workbook(
        [
            ["日期", "PM2.5", "PM10", "O3", "SO2", "NO2", "CO", "AQI"],
            ["2025-01-01", 1, 2, 3, 4, 5, 6, 7],
        ]
    )
    files = [
        (
            f"历史日数据_{offset}-{mask}.xlsx",
            timestamp_at_hour(0),
            content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :],
        )
        for offset in range(len(content))
        for mask in (1, 6, 255)
    ]
    validated_df = validate_workbooks(
        parse_workbook_files(create_local_df(spark, files, SCHEMAS["workbooks"]))
    )
    outcomes = collect_sorted_tuples(validated_df, "verdict", "aqi")
    assert len(outcomes) == len(files) and set(outcomes) == {
        ("ok", 7),
        ("format", None),
    }
