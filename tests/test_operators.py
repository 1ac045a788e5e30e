"""Unit tests for operators, using small inputs with easily verified results."""

import random

import pytest
from pyspark.sql.functions import col, expr, when

from plumecast.columns import FEATURES
from plumecast.errors import SchemaError
from plumecast.operators import features, panel, rollup, scaling, sequences, series
from plumecast.operators.components import connected_components
from plumecast.operators.running import assign_range_slices, with_running_totals
from plumecast.operators.synchrony import airshed_groups, city_synchrony
from plumecast.plans.inputs import air_days, load_full_panel
from plumecast.session import create_local_df
from plumecast.sources.cities import build_city_dimension
from plumecast.sources.tables import read_table
from tests.building import day, timestamp_at_hour, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql_definition

HOURLY_SCHEMA = "city string, ts timestamp_ntz, pm25 double, pm10 double, o3 double, so2 double, no2 double, co_ug double"


def make_series_df(spark, values):
    rows = [("甲", day(3 * i), value) for i, value in enumerate(values)]
    return create_local_df(
        spark, reversed(rows), "city string, obs_date date, aqi double"
    )


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_tuples(df, "obs_date", column)]


def test_daily_aqi_uses_unrounded_means_and_imputed_defaults(spark):
    rows = [
        ("empty", timestamp_at_hour(0), *[None] * 6),
        ("fine", timestamp_at_hour(0), 35.76, *[None] * 5),
    ]
    rows += [
        ("gas", timestamp_at_hour(hour), *[None] * 5, value)
        for hour, value in enumerate([1000, None, 3000])
    ]
    hourly_df = create_local_df(spark, rows, HOURLY_SCHEMA)
    columns = ("city", "pm25", "co", "aqi", "readings")
    expected = [
        ("empty", None, None, 25, 1),
        ("fine", 35.8, None, 50, 1),
        ("gas", None, 2.0, 50, 3),
    ]
    assert (
        collect_sorted_tuples(rollup.compute_daily_aqi(hourly_df), *columns) == expected
    )
    assert collect_sorted_tuples(
        rollup.compute_daily_aqi(hourly_df, store_imputed=True), *columns
    )[0] == ("empty", 15.0, 0.5, 25, 1)


def test_forward_fill_replaces_leading_nulls_with_zero(spark):
    assert collect_values_by_date(
        panel.forward_fill(make_series_df(spark, [None, 5, None, None, 7]), ["aqi"]),
        "aqi",
    ) == [0, 5, 5, 5, 7]


def test_rolling_means_require_full_window(spark):
    means_df = features.add_rolling_means(
        make_series_df(spark, [1, 2, 3, 4, 5]), sizes=[3]
    )
    assert collect_values_by_date(means_df, "aqi_rolling_3") == [None, None, None, 2, 3]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 1000], (2.5, 1.118033988749895)),
        ([0.1] * 9, (0.1, 1)),
        ([None, None, 3], (None, None)),
    ],
)
def test_scaler_uses_population_stddev_of_oldest_rows(spark, values, expected):
    assert scaling.fit_scaler(make_series_df(spark, values), ["aqi"]) == {
        "aqi": expected
    }


def test_unscaled_forecasts_are_truncated_toward_zero(spark):
    unscaled_aqi = scaling.invert_scaler(
        col("aqi"), scaling.Scale(40.0, 10.0), truncate=True
    )
    assert collect_values_by_date(
        make_series_df(spark, [0.49, -4.09, -5.05]).withColumn("aqi", unscaled_aqi),
        "aqi",
    ) == [44, 0, -10]


def test_build_features_reports_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="pm25, .* wind_speed"):
        features.build_features(make_series_df(spark, [1]))


def test_features_do_not_leak_future_data(spark, odd_dir):
    panel_df = load_full_panel(spark, odd_dir)
    is_future = expr("obs_date >= '2025-11-01'")
    scaler = scaling.fit_scaler(panel_df)
    modified_df = panel_df.withColumn(
        "aqi", when(is_future, 500).otherwise(col("aqi"))
    ).repartition(7)
    before_df, after_df = (
        features.build_features(df, scaler).filter(~is_future)
        for df in (panel_df, modified_df)
    )
    assert before_df.columns[2:-1] == list(FEATURES)
    assert_same_rows(before_df, after_df, tolerance=0)


@pytest.mark.parametrize(
    ("rows", "train", "val"), [(1096, 865, 217), (16, 1, 1), (15, 0, 1), (14, 0, 0)]
)
def test_sequence_counts(spark, rows, train, val):
    splits = collect_values_by_date(
        sequences.split_sequences(
            sequences.index_sequences(make_series_df(spark, [1] * rows))
        ),
        "split",
    )
    assert [split for split in splits if split] == ["train"] * train + ["val"] * val


@pytest.mark.parametrize(
    ("count", "plan", "train_ends", "size"),
    [
        (1082, sequences.FoldPlan(), [541, 649, 757, 865, 973], 108),
        (5695, sequences.FoldPlan(), [2847, 3416, 3985, 4554, 5123], 569),
        (16, sequences.FoldPlan(), range(8, 16), 1),
        (1, sequences.FoldPlan(), [], 1),
        (
            100,
            sequences.FoldPlan(initial=0.6, step=0.05, validation=0.3),
            [60, 65, 70],
            30,
        ),
    ],
)
def test_fold_bounds(spark, count, plan, train_ends, size):
    folds_df = sequences.build_walk_forward_folds(
        sequences.index_sequences(make_series_df(spark, [1] * (count + 14))), plan
    )
    assert collect_sorted_tuples(folds_df, "train_end", "val_end") == [
        (end, end + size) for end in train_ends
    ]


def test_external_tables_are_conformed_unioned_and_filtered(spark):
    external_df = create_local_df(spark, [(1.5, day(0))], "`PM2.5` double, `日期` date")
    column_mapping = {"日期": "obs_date", "PM2.5": "pm25"}
    unioned_df = series.union_all(
        series.conform_columns(external_df, column_mapping, city)
        for city in ("甲", "甲", "乙")
    )
    assert (
        collect_sorted_tuples(series.filter_by_cities(unioned_df, ["甲"]))
        == [("甲", day(0), 1.5)] * 2
    )


def test_default_city_dimension(spark):
    cities_df = build_city_dimension(spark)
    assert collect_sorted_tuples(cities_df, "ordinal") == list(zip(range(1, 18)))
    assert collect_sorted_tuples(cities_df.filter("featured"), "ordinal", "city") == [
        (1, "武汉市"),
        (4, "宜昌市"),
        (17, "神农架林区"),
    ]


def test_running_totals_carry_across_slices_and_null_groups(spark, uncoalesced):
    rng = random.Random(0)
    rows = [
        (i, rng.choice(["a", "a", "b", None]), rng.randint(0, 9)) for i in range(300)
    ]
    sliced_df = assign_range_slices(
        create_local_df(spark, rows, "at int, team string, amount int"), ["at"]
    )
    assert len(collect_sorted_tuples(sliced_df.select("slice").distinct())) > 1
    totals_df = with_running_totals(
        sliced_df, ["at"], {"total": col("amount")}, by=["team"]
    )
    expected = [
        (i, sum(row[2] for row in rows[: i + 1] if row[1] == team))
        for i, team, _ in rows
    ]
    assert collect_sorted_tuples(totals_df, "at", "total") == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(150, node) for node in range(100, 200)],
        (300, 300),
    ]
    actual = collect_sorted_tuples(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        "node",
        "root",
    )
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]


@pytest.mark.parametrize("operator", [city_synchrony, airshed_groups])
def test_splitting_provinces_into_blocks_preserves_results(spark, sample_dir, operator):
    result_df = operator(
        air_days(spark, sample_dir),
        read_table(spark, sample_dir, "cities"),
        block_cities=2,
    )
    assert_same_rows(result_df, run_sql_definition(sample_dir, operator.__name__))
