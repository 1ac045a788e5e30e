"""Generate small, seeded versions of all input tables, covering the edge cases their schemas allow.

All names, values and malformed response bodies are synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

from plumecast.columns import MEASUREMENT_COLUMNS
from plumecast.model.network import Architecture
from plumecast.sources.daily_files import HEADER
from plumecast.sources.responses import AIR_KEYS
from tests.building import (
    make_air_body,
    day,
    timestamp_at_hour,
    make_live_body,
    make_location_body,
    make_weather_body,
    make_workbook,
    write_tables,
)

QUOTED = 'He said "hi", twice'
SPACED = " padded "
UNLISTED = "已撤销市"
FLAT = "恒定市"
SILENT = "无数据市"

# Start date and row count of each city's time series.
CITY_DATE_SPANS = {
    "长久市": (date(2025, 8, 1), 290),
    "相随市": (date(2025, 9, 1), 240),
    "早期市": (date(2022, 11, 20), 130),
    QUOTED: (date(2025, 10, 1), 130),
    SPACED: (date(2024, 2, 20), 30),
    UNLISTED: (date(2025, 10, 15), 120),
    FLAT: (date(2025, 10, 1), 125),
    "ｆ": (date(2025, 5, 1), 1),
    "𠀀": (date(2025, 5, 1), 13),
    "十四市": (date(2025, 5, 1), 14),
    "十五市": (date(2025, 5, 1), 15),
    "十六市": (date(2025, 5, 1), 16),
}
# These cities have equal means, so ranking must break ties by name in code point order.
CONSTANT_VALUE_CITIES = (FLAT, "ｆ", "𠀀")

# DST starts on this date in the test session's time zone, so 02:00 does not exist.
FEED_START = datetime(2026, 3, 8)

MALFORMED_BODIES = (
    None,
    "",
    "<html></html>",
    "[]",
    "null",
    '{"code":"200"',
    '{"code":"200"} trailing',
    "{}",
)


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf, -math.inf, -999.0, 5000.0])
        if rng.random() < 0.06
        else value
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _make_cities() -> list[tuple]:
    names = [name for name in (*CITY_DATE_SPANS, SILENT) if name != UNLISTED]
    return [
        (
            name,
            100 - 3 * i,
            f"short{i // 2}",
            "甲省" if i < 7 else "a/b=[c]",
            i % 3 == 0,
            30.0,
            110.0,
            31.0,
            111.0,
        )
        for i, name in enumerate(names)
    ]


def _make_daily_tables(rng: random.Random) -> dict[str, list[tuple]]:
    air_rows, weather_rows = [], []
    for city, (obs_date, row_count) in CITY_DATE_SPANS.items():
        for row_index in range(row_count):
            aqi = (
                70
                if city in CONSTANT_VALUE_CITIES
                else int(
                    90 + 60 * math.sin(obs_date.toordinal() / 4) + rng.gauss(0, 12)
                )
            )
            values = [
                _maybe_corrupt(rng, round(aqi * factor + rng.random(), 1))
                for factor in (0.7, 1.2, 1, 0.1, 0.4)
            ]
            air_rows.append(
                (
                    city,
                    obs_date,
                    *([None] * 6 if row_index == 9 else [*values, 0.7]),
                    aqi,
                )
            )
            next_date = day(1 if rng.random() < 0.94 else rng.randint(2, 4), obs_date)
            for offset in range((next_date - obs_date).days):
                if (
                    city != SPACED
                    and row_index > 2
                    and rng.random() < 0.85
                    and day(offset, obs_date) != date(2026, 1, 1)
                ):
                    measurements = [
                        _maybe_corrupt(rng, round(rng.uniform(0, 25), 1))
                        for _ in range(3)
                    ]
                    weather_rows.append((city, day(offset, obs_date), *measurements))
            obs_date = next_date
    weather_rows.append((SILENT, date(2025, 1, 1), 1.0, 2.0, 3.0))
    return {
        "daily_air": _with_duplicates(rng, air_rows),
        "daily_weather": _with_duplicates(rng, weather_rows),
    }


def _make_hourly_readings(rng: random.Random) -> list[tuple]:
    rows = [(FLAT, 9, FEED_START, timestamp_at_hour(30, FEED_START), *[None] * 6)]
    for station, city in enumerate(["长久市", "长久市", "相随市", UNLISTED, SPACED]):
        for offset in range(-24, 96):
            if rng.random() < 0.2 or (city == "相随市" and 24 <= offset < 48):
                continue
            for delay in rng.sample(
                [0.5, 1, 2, 2.01, 7, 50], k=rng.choice([1, 1, 1, 2, 3])
            ):
                values = [
                    _maybe_corrupt(rng, float(rng.randint(0, max_value)))
                    for max_value in (120, 200, 220, 30, 70, 3000)
                ]
                rows.append(
                    (
                        city,
                        station,
                        timestamp_at_hour(offset, FEED_START),
                        timestamp_at_hour(offset + delay, FEED_START),
                        *values,
                    )
                )
    return _with_duplicates(rng, rows)


def _responses(
    rng: random.Random, payloads: list[tuple[str, str]], start: datetime, hours: int
) -> list[tuple]:
    failures = [(payloads[0][0], 200, body) for body in MALFORMED_BODIES]
    failures += [(payloads[1][0], status, payloads[0][1]) for status in (None, 500)]
    responses = (
        [(key, 200, body) for key, body in payloads] + failures + [(SILENT, 429, "{}")]
    )
    ids = rng.sample(range(1000), len(responses))
    rows = [
        (response_id, key, timestamp_at_hour(rng.randrange(hours), start), status, body)
        for response_id, (key, status, body) in zip(ids, responses, strict=True)
    ]
    return _with_duplicates(rng, rows)


def _make_air_payloads(rng: random.Random) -> list[tuple[str, str]]:
    payloads = []
    for city in ("长久市", "相随市", QUOTED, SPACED, UNLISTED):
        for start, hours in ((0, 500), (470, 400), (860, 350), (100, 5)):
            hourly = {
                key: [rng.randint(-4, 300) / 2 for _ in range(hours)]
                for key in AIR_KEYS.values()
            }
            hourly["pm2_5"][:30] = hourly["carbon_monoxide"][:30] = [None] * min(
                30, hours
            )
            payloads.append(
                (city, make_air_body(timestamp_at_hour(start), hours, **hourly))
            )
    return payloads + [
        (FLAT, make_air_body(timestamp_at_hour(720), 48, None)),
        (
            FLAT,
            make_air_body(FEED_START, 2, time=["2026-03-08T02:00"] * 2, pm10=[1, 2]),
        ),
        ("十四市", make_air_body(timestamp_at_hour(0), 2, ozone=[1.0])),
        ("十四市", make_air_body(timestamp_at_hour(0), 2, ozone=[1.0, "n/a"])),
        ("十四市", make_air_body(timestamp_at_hour(0), 1, time=["2025-02-30T00:00"])),
    ]


def _make_weather_payloads(rng: random.Random) -> list[tuple[str, str]]:
    spans = [
        (date(2022, 12, 28), 8),
        (date(2025, 12, 3), 25),
        (date(2025, 12, 20), 30),
        (date(2026, 6, 3), 6),
    ]
    return [
        (
            city,
            make_weather_body(
                *span,
                temperature_2m_mean=[
                    rng.choice([None, -3.5, 12.0]) for _ in range(span[1])
                ],
            ),
        )
        for city in ("长久市", QUOTED, SPACED, UNLISTED)
        for span in spans
    ] + [("相随市", make_weather_body(day(0), 0))]


def _make_location_payloads() -> list[tuple[str, str]]:
    matches = {
        "short0": [["007", "8"], ["old"], [""]],
        "short1": [["B"], []],
        "short2": [["quiet"]],
        "short4": [["B"]],
    }
    return [
        (name, make_location_body(*ids))
        for name, lookups in matches.items()
        for ids in lookups
    ]


def _make_live_payloads(rng: random.Random) -> list[tuple[str, str]]:
    def make_raw_value() -> str:
        return (
            rng.choice(["", "-", "NA", "1e2", "-3"])
            if rng.random() < 0.1
            else str(rng.randint(20, 170))
        )

    def make_publish_time() -> str:
        timestamp = f"{timestamp_at_hour(rng.randrange(-24, 48) / 2, FEED_START):%Y-%m-%dT%H:%M}"
        return timestamp + rng.choice(["+08:00"] * 6 + ["Z", "+00:00", "-03:30", ""])

    payloads = [
        (
            location,
            make_live_body(
                make_publish_time(),
                make_raw_value(),
                pm2p5=make_raw_value(),
                co="0.8",
                category="",
                primary="NA",
            ),
        )
        for location in ["007", "old", "B", "C"] * 45
    ]
    return payloads + [
        ("undated", make_live_body("NA", "12.0")),
        ("B", '{"code":"200","now":{}}'),
        ("B", '{"code":"402"}'),
    ]


def _make_daily_files(rng: random.Random) -> list[tuple]:
    def make_csv_line() -> str:
        city = rng.choice(["长久市", "早期市", "十四市", "𠀀", "新设市", QUOTED])
        obs_date = day(
            rng.randint(-3, 25), CITY_DATE_SPANS.get(city, CITY_DATE_SPANS["ｆ"])[0]
        )
        city_field = (
            '"' + city.replace('"', '""') + '"'
            if city == QUOTED or rng.random() < 0.3
            else city
        )
        return f"{city_field},{obs_date}{rng.choice(['', ' 08:00:00'])},12.5,,80,-1,7,0.66,{rng.randint(20, 200)}"

    invalid_lines = [
        "",
        "长久市,2025-02-30,1,1,1,1,1,1,1",
        ",2025-01-01,1,1,1,1,1,1,1",
        "a,b",
        "x,2025-01-01,1,1,1,1,1,1,1.0",
    ]
    file_contents = [
        rng.choice(["", "﻿"])
        + rng.choice(["\n", "\r\n"]).join(
            [HEADER, *invalid_lines, *[make_csv_line() for _ in range(20)]]
        )
        for _ in range(6)
    ]
    file_contents += [HEADER, f"{HEADER.lower()}\n{make_csv_line()}\n", ""]
    return [
        (file_id, timestamp_at_hour(rng.randrange(3)), text)
        for file_id, text in enumerate(file_contents)
    ]


def _make_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    weights = [
        (
            name,
            tensor,
            list(shape),
            [rng.uniform(-0.3, 0.5) for _ in range(math.prod(shape))],
        )
        for name, hidden_size in (("current", 4), ("candidate", 6), ("unscaled", 2))
        for tensor, shape in Architecture(23, hidden_size).shapes().items()
    ]
    scalers = [
        (name, feature, rng.uniform(40, 60), rng.uniform(60, 90))
        for name in ("current", "candidate", "weightless")
        for feature in MEASUREMENT_COLUMNS
    ]
    return {"model_weights": weights, "model_scalers": scalers}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    sheet = [["日期", "PM2.5", "PM10", "O3", "SO2", "NO2", "CO", "AQI"]]
    sheet += [
        [
            str(day(-days_back, date(2025, 9, 20))),
            1.5,
            None,
            3,
            4,
            5,
            0.6,
            50 + days_back,
        ]
        for days_back in range(0, 20, 2)
    ]
    return write_tables(
        output_dir,
        cities=_make_cities(),
        hourly_readings=_make_hourly_readings(rng),
        air_responses=_responses(rng, _make_air_payloads(rng), FEED_START, 2),
        weather_responses=_responses(rng, _make_weather_payloads(rng), FEED_START, 2),
        location_responses=_responses(rng, _make_location_payloads(), FEED_START, 2),
        live_responses=_responses(rng, _make_live_payloads(rng), FEED_START, 30),
        daily_files=_make_daily_files(rng),
        workbooks=[
            ("历史日数据_相随市.xlsx", timestamp_at_hour(0), make_workbook(sheet)),
            ("~$历史日数据_长久市.xlsx", timestamp_at_hour(0), b"lock"),
        ],
        **_make_daily_tables(rng),
        **_make_model_tables(rng),
    )
