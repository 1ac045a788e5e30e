"""Unit tests for column expressions, using hand-picked values."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from plumecast.functions import aqi, dates, parsing, stats
from plumecast.functions.names import canonical_city_name
from plumecast.functions.vectors import attention_pool
from plumecast.session import create_local_df


def over(spark, expression, values, data_type="double"):
    """Load the values into column ``v`` and return the expression's result for each row."""
    return [
        value
        for (value,) in create_local_df(spark, zip(values), f"v {data_type}")
        .select(expression)
        .collect()
    ]


def aggregate(spark, expression, xs, ys):
    return (
        create_local_df(spark, zip(xs, ys, strict=True), "x double, y double")
        .agg(expression)
        .first()[0]
    )


def test_sub_index_interpolates_and_returns_max_when_out_of_range(spark):
    values = [0, 18.9, 35, 36, 55, 75, 500, 501, -1, None]
    expected = [0, 27, 50, 51.25, 75, 100, 500, 500, 500, None]
    assert (
        over(spark, aqi.sub_index("v", aqi.CONCENTRATION_BREAKPOINTS["pm25"]), values)
        == expected
    )


@pytest.mark.parametrize("edges", aqi.CONCENTRATION_BREAKPOINTS.values())
def test_sub_index_is_exact_at_breakpoints(spark, edges):
    assert over(spark, aqi.sub_index("v", edges), edges) == list(aqi.AQI_BREAKPOINTS)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.sampled_from(list(aqi.CONCENTRATION_BREAKPOINTS.values())),
    st.lists(st.floats(0, 3000), min_size=2, max_size=200),
)
def test_sub_index_is_non_decreasing(spark, edges, values):
    indices = over(spark, aqi.sub_index("v", edges), sorted(values))
    assert indices == sorted(indices)


def test_rounds_half_to_even(spark):
    assert over(spark, aqi.round_half_even("v", 1), [0.15, 0.25, 0.35, 0.45, None]) == [
        0.2,
        0.2,
        0.4,
        0.4,
        None,
    ]


def test_aqi_band_boundaries(spark):
    values = [-5, 49, 50, 74, 75, 99, 100, 150, 151, None]
    assert over(spark, aqi.aqi_band(col("v")), values, "int") == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        None,
    ]


def test_calendar_columns(spark):
    days = [
        date(2024, 1, 1),
        date(2024, 3, 1),
        date(2024, 6, 2),
        date(2024, 11, 30),
        date(2024, 12, 1),
    ]
    calendar = dates.calendar_columns("v")
    assert over(spark, calendar["day_of_week"], days, "date") == [0, 4, 6, 5, 6]
    assert over(spark, calendar["season"], days, "date") == [1, 2, 3, 4, 1]
    assert over(
        spark, dates.day_span("DATE '2023-01-01'", "v"), [date(2025, 12, 31)], "date"
    ) == [1096]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.decimal_number,
            {"-12.5": -12.5, "7": 7.0, ".5": 0.5},
            ["", " 1", "1\n", "1e3", "NaN", "1d", "-"],
        ),
        (
            parsing.whole_number,
            {"007": 7, "-3": -3},
            ["1.0", "1.", "١", "99999999999", None],
        ),
        (
            parsing.calendar_day,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025", "0000-01-01"],
        ),
        (
            parsing.normalize_date,
            {"2025-03-01 23:59:59": date(2025, 3, 1)},
            ["2025-03-01 24:00:00", "2025-03-01 x"],
        ),
        (
            parsing.clock_minute,
            {"2026-03-08T02:30": datetime(2026, 3, 8, 2, 30)},
            ["2026-03-08T02:30:00"],
        ),
        (
            parsing.local_time,
            dict.fromkeys(
                ["2026-03-07T18:00Z", "2026-03-07T14:30-03:30"], datetime(2026, 3, 8, 2)
            ),
            ["2026-03-08T02:00", "2026-03-08T02:00+25:00", "2026-02-30T02:00Z", "NA"],
        ),
    ],
)
def test_string_parsers_are_strict(spark, reader, readable, unreadable):
    actual = over(spark, reader(col("v")), [*readable, *unreadable], "string")
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_non_finite_values_become_null(spark):
    assert over(
        spark, parsing.finite_or_null("v"), [-1.5, math.nan, math.inf, -math.inf, None]
    ) == [-1.5, *[None] * 4]


def test_canonical_names(spark):
    actual = over(
        spark, canonical_city_name(col("v")), ["武汉", "恩施", "神农架", None], "string"
    )
    assert actual == ["武汉市", "恩施土家族苗族自治州", "神农架林区", None]


@pytest.mark.parametrize(
    ("xs", "ys", "expected"),
    [
        ([1, 2, 3, 4], [2, None, 5, 4], 0.7857142857142857),
        ([0.1, 0.1, 0.1, 9], [1, 2, 3, None], None),
        ([1], [2], None),
        ([], [], None),
    ],
)
def test_pearson_uses_complete_pairs_only(spark, xs, ys, expected):
    assert aggregate(spark, stats.pearson("x", "y"), xs, ys) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("actual", "errors", "expected"),
    [
        ([1, 2, 3], [0, 0, 1], 0.5),
        ([1], [0], None),
        ([0.1] * 3, [0] * 3, 1),
        ([0.1] * 3, [0, 1, 0], 0),
    ],
)
def test_r_squared(spark, actual, errors, expected):
    assert aggregate(
        spark, stats.r_squared(col("x"), col("y")), actual, errors
    ) == pytest.approx(expected)


def test_smooth_l1_loss(spark):
    assert aggregate(spark, stats.smooth_l1_loss(col("x")), [0.5, -2], [0, 0]) == 0.8125


@pytest.mark.parametrize(
    ("query", "weights"), [([0.0, 0.0], [1 / 3] * 3), ([900.0, 0.0], [0, 0, 1])]
)
def test_attention_pool_with_uniform_and_one_hot_weights(spark, query, weights):
    states = [[1.0, 4.0], [2.0, -2.0], [3.0, 1.0]]
    (pooled,) = over(
        spark, attention_pool(col("v"), lit(query)), [states], "array<array<double>>"
    )
    assert pooled.weights == pytest.approx(weights)
    assert pooled.context == pytest.approx(np.array(weights) @ states)
