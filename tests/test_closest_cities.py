"""Tests for finding the cities most correlated with each city."""

import pytest

from plumecast.operators.synchrony import closest_cities
from plumecast.plans.inputs import air_days
from plumecast.sources.tables import read_table
from tests.building import day, make_city_rows, collect_sorted_tuples, write_tables
from tests.comparing import assert_same_rows, run_sql_definition


def run_closest_cities(spark, data_dir, **options):
    return closest_cities(
        air_days(spark, data_dir), read_table(spark, data_dir, "cities"), **options
    )


def test_top_k_with_small_blocks_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        run_closest_cities(spark, sample_dir, block_cities=4),
        run_sql_definition(sample_dir, "closest_cities"),
    )


@pytest.mark.parametrize("block_cities", [1, 256])
def test_breaks_ties_by_city_order_and_excludes_undefined_correlations(
    spark, tmp_path, block_cities
):
    base_series = [i * 7 % 11 for i in range(40)]
    series = {
        "丙": base_series,
        "乙": [3 * aqi + 1 for aqi in base_series],
        "甲": [7 * aqi for aqi in base_series],
    }
    series |= {
        "against": [20 - aqi for aqi in base_series],
        "flat": [5] * 40,
        "short": base_series[:29],
    }
    daily_rows = [
        (city, day(offset), *[None] * 6, aqi)
        for city, values in series.items()
        for offset, aqi in enumerate(values)
    ]
    data_dir = write_tables(
        tmp_path, daily_air=daily_rows * 2, cities=make_city_rows(*series)
    )
    result_df = run_closest_cities(
        spark, data_dir, partners=1, block_cities=block_cities
    )
    assert dict(collect_sorted_tuples(result_df, "city", "partner")) == {
        "丙": "乙",
        "乙": "丙",
        "甲": "丙",
        "against": "丙",
    }
