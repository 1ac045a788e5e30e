"""Tests for change detection between newly computed and stored features."""

from plumecast.columns import FEATURES
from plumecast.operators.features import find_changed_features
from plumecast.operators.series import repartition_by_city
from plumecast.session import create_local_df
from tests.building import day, collect_sorted_tuples


def test_compares_inputs_partitioned_by_city_without_extra_shuffle(spark, capsys):
    def make_features_df(*rows):
        ddl = ", ".join(
            ["city string, obs_date date", *(f"{name} double" for name in FEATURES)]
        )
        return repartition_by_city(
            create_local_df(
                spark,
                [
                    (city, day(offset), *[value] * len(FEATURES))
                    for city, offset, value in rows
                ],
                ddl,
            )
        )

    stored_df = make_features_df(
        ("甲", 0, 1.0), ("甲", 1, 1.0), ("甲", 2, 1.0), ("乙", 3, 1.0)
    )
    changed_df = find_changed_features(
        make_features_df(("甲", 0, 1 + 1e-12), ("甲", 1, 2.0), ("甲", 3, 1.0)),
        stored_df,
    )
    changed_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
    assert collect_sorted_tuples(changed_df, "city", "obs_date", "change_kind") == [
        ("甲", day(1), "changed"),
        ("甲", day(3), "added"),
    ]
