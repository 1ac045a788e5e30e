"""The daily history is computed in tasks of bounded size."""

import re

from plumecast.plans import publishing
from plumecast.plans.inputs import air_days
from tests.building import day, write_tables


def test_source_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, capsys
):
    def read_and_explain_source(spark, data_dir, _):
        air_days(spark, data_dir).explain()
        return air_days(spark, data_dir)

    data_dir = write_tables(
        tmp_path, daily_air=[("甲", day(i), *[1.0] * 6, i) for i in range(50)]
    )
    monkeypatch.setattr(
        "plumecast.session.TASK_BYTES",
        (tmp_path / "daily_air.parquet").stat().st_size // 9 + 1,
    )
    monkeypatch.setitem(publishing.DAILY_SOURCES, "station", read_and_explain_source)
    assert (
        publishing.publish_daily_history(spark, data_dir, sources=("station",)).count()
        == 50
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    ) == ["9"]
