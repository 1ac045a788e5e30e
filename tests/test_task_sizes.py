"""Test that task counts scale with input size and that the session config is restored afterwards."""

import pytest

from plumecast.operators.rollup import compute_ozone_peaks
from plumecast.operators.versions import current_readings
from plumecast.session import TASK_BYTES, sized_for, get_task_count
from plumecast.sources.tables import read_table
from tests.test_query_plans import find_unaggregated_shuffles


def test_task_count_scales_with_input_and_config_is_restored_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sized_for(
        spark, 301 * TASK_BYTES, multiple_of=5
    ):
        with sized_for(spark, 0):
            assert get_task_count(spark) == 305
        assert get_task_count(spark) == 305
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_ozone_is_aggregated_before_each_shuffle_and_expanded_after_the_last(
    spark, odd_dir, capsys
):
    compute_ozone_peaks(
        current_readings(read_table(spark, odd_dir, "hourly_readings"))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        find_unaggregated_shuffles(plan) == []
        and "Broadcast" not in plan
        and "Python" not in plan
    )
    assert plan.split("Exchange")[0].count("HashAggregate") == 2
